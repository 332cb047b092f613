WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY movie_id ORDER BY user_id, rating NULLS FIRST) AS place
    FROM identified
),
chunks AS (
    SELECT movie_id, ((place - 1) // 5000)::INTEGER AS chunk_no,
           list({'user_id': user_id, 'rating': rating} ORDER BY place) AS pairs
    FROM numbered GROUP BY movie_id, chunk_no
)
SELECT movie_id, coalesce(chunk_no, 0) AS chunk_no, coalesce(title, '') AS title,
       coalesce(pairs, []) AS pairs
FROM chunks
FULL JOIN (SELECT DISTINCT movie_id FROM movies WHERE movie_id IS NOT NULL) USING (movie_id)
LEFT JOIN titles USING (movie_id)
