WITH marked AS (
    SELECT *,
           rated_at > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)
               + INTERVAL 30 MINUTE AS after_gap
    FROM rate_events
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
    FROM marked
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
       first(movie_id ORDER BY rating DESC, movie_id) FILTER (rating > 0) AS movie_id,
       max(rating) FILTER (rating > 0) AS rating
FROM numbered GROUP BY user_id, sitting
