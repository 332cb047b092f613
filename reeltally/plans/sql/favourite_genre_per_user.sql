WITH liked AS (SELECT * FROM likes JOIN genres USING (movie_id))
SELECT user_id, genre, n_bearing / n_liked AS share, n_liked, n_genres
FROM (SELECT user_id, genre, count(*) AS n_bearing FROM liked GROUP BY ALL)
JOIN (
    SELECT user_id, count(DISTINCT movie_id) AS n_liked, count(DISTINCT genre) AS n_genres
    FROM liked GROUP BY user_id
) USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_bearing DESC, genre) = 1
