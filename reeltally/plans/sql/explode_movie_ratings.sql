SELECT user_id, movie_id, title, rating FROM list_entries LEFT JOIN numbers USING (rating_raw)
