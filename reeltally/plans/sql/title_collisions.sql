SELECT movie_id, titles.title, count(*) OVER same_title AS n_movies, coalesce(n_fans, 0) AS n_fans,
       sum(coalesce(n_fans, 0)) OVER same_title::BIGINT AS n_title_fans
FROM titles LEFT JOIN fans USING (movie_id)
WHERE movie_id IS NOT NULL
WINDOW same_title AS (PARTITION BY titles.title)
QUALIFY n_movies > 1
