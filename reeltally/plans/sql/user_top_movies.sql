SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id)::INTEGER AS place,
       movie_id, coalesce(title, '') AS title, rating
FROM highest LEFT JOIN titles USING (movie_id)
WHERE rating > 0
QUALIFY place <= 5
