SELECT user_id, movie_id, coalesce(title, '') AS title, rating
FROM parsed LEFT JOIN titles USING (movie_id)
