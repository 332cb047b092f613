SELECT 'movie_ratings' AS stage, count(*) AS n_rows, count(DISTINCT coalesce(title, '')) AS n_titles
FROM identified
FULL JOIN (SELECT DISTINCT movie_id FROM movies WHERE movie_id IS NOT NULL) USING (movie_id)
LEFT JOIN titles USING (movie_id)
HAVING count(*) > 0
UNION ALL SELECT 'favourites', sum(n_users)::BIGINT, count(*) FROM title_counts HAVING count(*) > 0
UNION ALL SELECT 'title_counts', count(*), count(*) FROM title_counts HAVING count(*) > 0
