SELECT user_id, movie_id, coalesce(title, '') AS title, rating
FROM (SELECT user_id FROM best) LEFT JOIN favourites USING (user_id)
