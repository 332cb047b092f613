WITH weekly AS (
    SELECT rated_on - age::INTEGER AS window_start, movie_id, count(DISTINCT user_id) AS n_users
    FROM (SELECT *, unnest(range(7)) AS age FROM rate_events WHERE rating >= 4)
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY n_users DESC, movie_id)::INTEGER
           AS place,
       movie_id, coalesce(title, '') AS title, n_users
FROM weekly LEFT JOIN titles USING (movie_id)
QUALIFY place <= 10
