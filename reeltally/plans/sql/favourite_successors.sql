SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY n DESC, next_movie_id)::INTEGER AS place,
       next_movie_id, n AS n_switches, n / sum(n) OVER (PARTITION BY movie_id) AS share
FROM (
    SELECT previous_movie_id AS movie_id, favourite AS next_movie_id, count(*) AS n
    FROM switches WHERE previous_movie_id IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 3
