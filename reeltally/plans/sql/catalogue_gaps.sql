SELECT movie_id,
       CASE WHEN is_listed IS NULL THEN 'unlisted'
            WHEN titles.title IS NULL THEN 'untitled'
            WHEN n IS NULL THEN 'unrated' END AS problem,
       coalesce(n, 0) AS n_ratings, coalesce(n_fans, 0) AS n_fans
FROM (SELECT DISTINCT movie_id, true AS is_listed FROM movies WHERE movie_id IS NOT NULL)
FULL JOIN (SELECT movie_id, count(*) AS n FROM valid GROUP BY movie_id) USING (movie_id)
LEFT JOIN titles USING (movie_id)
LEFT JOIN fans USING (movie_id)
WHERE problem IS NOT NULL
