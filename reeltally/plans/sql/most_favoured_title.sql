SELECT * FROM title_counts WHERE title <> '' QUALIFY rank() OVER (ORDER BY n_users DESC) = 1
