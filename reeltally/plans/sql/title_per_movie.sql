SELECT movie_id, coalesce(min(title) FILTER (title <> ''), '') AS title, count(*) AS n_rows,
       count(DISTINCT title) FILTER (title <> '') AS n_titles
FROM movies WHERE movie_id IS NOT NULL
GROUP BY movie_id
