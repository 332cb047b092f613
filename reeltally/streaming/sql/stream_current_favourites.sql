WITH decided AS (
    SELECT user_id, movie_id, if(change_kind = 'rate', rating, NULL) AS standing
    FROM (SELECT * FROM rate_events UNION ALL SELECT * FROM withdraw_events)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC
    ) = 1
)
SELECT user_id, first(movie_id ORDER BY standing DESC, movie_id) FILTER (standing > 0) AS movie_id,
       max(standing) FILTER (standing > 0) AS rating, count(standing) AS n_standing
FROM decided GROUP BY user_id
