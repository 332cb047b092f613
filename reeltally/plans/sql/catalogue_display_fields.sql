WITH trimmed AS (
    SELECT DISTINCT movie_id, trim(coalesce(titles.title, ''), ' ') AS raw
    FROM movies LEFT JOIN titles USING (movie_id) WHERE movie_id IS NOT NULL
),
steps AS (
    SELECT movie_id,
           trim(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), ' ') AS unquoted,
           regexp_full_match(right(unquoted, 6), '\([0-9]{4}\)') AS has_year,
           trim(if(has_year, left(unquoted, -6), unquoted), ' ') AS undated,
           list_filter(['The', 'A', 'An'], lambda word: undated LIKE '%, ' || word)[1] AS article
    FROM trimmed
)
SELECT movie_id,
       trim(coalesce(article || ' ' || left(undated, -length(article) - 2), undated), ' ')
           AS display_name,
       CASE WHEN has_year THEN unquoted[-5:-2]::INTEGER END AS release_year,
       coalesce(genre_list, []) AS genre_list
FROM steps
LEFT JOIN (SELECT movie_id, list(genre ORDER BY genre) AS genre_list FROM genres GROUP BY movie_id)
    USING (movie_id)
