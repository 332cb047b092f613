SELECT movie_id, ((place - 1) // 5000)::INTEGER AS chunk_no,
       list({'user_id': user_id, 'rating': rating} ORDER BY place) AS pairs
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY movie_id ORDER BY user_id, rating NULLS FIRST) AS place
    FROM identified
)
GROUP BY movie_id, chunk_no
