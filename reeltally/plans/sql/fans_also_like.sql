WITH overlap AS (
    SELECT favourites.movie_id, likes.movie_id AS other_movie_id, count(*) AS n
    FROM favourites JOIN likes USING (user_id)
    WHERE favourites.movie_id <> likes.movie_id
    GROUP BY ALL
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY n DESC, other_movie_id)::INTEGER AS place,
       other_movie_id, n AS n_fans,
       (n / fans.n_fans) / (n_likers / (SELECT count(*) FROM favourites)) AS lift
FROM overlap
JOIN fans USING (movie_id)
JOIN (SELECT movie_id AS other_movie_id, count(*) AS n_likers FROM likes GROUP BY 1)
    USING (other_movie_id)
QUALIFY place <= 5
