SELECT genre, decade, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM (
    SELECT user_id, movie_id, coalesce(genre, '') AS genre,
           coalesce(regexp_extract_all(title, '\([0-9]{4}\)')[-1][2:4] || '0s', 'unknown') AS decade
    FROM favourites LEFT JOIN genres USING (movie_id)
)
GROUP BY CUBE (genre, decade)
HAVING count(*) > 0
