WITH moves AS (
    SELECT favourite AS movie_id, rated_at, 1 AS step FROM switches
    UNION ALL
    SELECT previous_movie_id, rated_at, -1 FROM switches WHERE previous_movie_id IS NOT NULL
),
monthly AS (
    SELECT movie_id, date_trunc('month', make_timestamp(epoch_us(rated_at)))::DATE AS month,
           count(*) FILTER (step > 0) AS n_gained, count(*) FILTER (step < 0) AS n_lost
    FROM moves GROUP BY ALL
)
SELECT monthly.*,
       sum(n_gained - n_lost) OVER (PARTITION BY movie_id ORDER BY month)::BIGINT AS n_fans,
       coalesce(title, '') AS title
FROM monthly LEFT JOIN titles USING (movie_id)
