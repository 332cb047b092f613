SELECT user_id, rated_at AS valid_from,
       lead(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS valid_to,
       favourite AS movie_id, previous_movie_id
FROM switches
