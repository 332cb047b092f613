SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY n_fans DESC, movie_id)::INTEGER AS place,
       movie_id, title, n_fans, n_fans / sum(n_fans) OVER (PARTITION BY genre) AS share
FROM fans JOIN genres USING (movie_id)
QUALIFY place <= 10
