WITH candidates AS (
    SELECT user_id, movie_id, rating_raw, rated_at, false AS from_feed FROM ratings
    UNION ALL
    SELECT user_id, movie_id, rating_raw, rated_at, true FROM rating_feed WHERE change_kind = 'rate'
),
alike AS (
    SELECT coalesce(strftime(make_timestamp(epoch_us(rated_at)), '%Y-%m'), 'undated') AS period,
           user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AS accepted,
           count(*) AS n, bool_and(from_feed) AS only_from_feed
    FROM candidates LEFT JOIN numbers USING (rating_raw)
    GROUP BY user_id, movie_id, rating, rated_at
)
SELECT period, sum(n)::BIGINT AS n_received, sum(if(accepted, 0, n))::BIGINT AS n_rejected,
       count(*) FILTER (accepted) AS n_archived, sum(if(accepted, n - 1, 0))::BIGINT AS n_repeats,
       count(*) FILTER (accepted AND only_from_feed) AS n_from_feed
FROM alike
GROUP BY period
