WITH finalists AS (SELECT movie_id FROM fans ORDER BY n_fans DESC, movie_id LIMIT 20)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b,
       count(*) FILTER (of_a.rating > of_b.rating) AS n_prefer_a,
       count(*) FILTER (of_a.rating < of_b.rating) AS n_prefer_b,
       count(*) FILTER (of_a.rating = of_b.rating) AS n_equal
FROM finalists a
JOIN finalists b ON a.movie_id < b.movie_id
JOIN highest of_a ON of_a.movie_id = a.movie_id
LEFT JOIN highest of_b ON of_b.movie_id = b.movie_id AND of_b.user_id = of_a.user_id
GROUP BY ALL
