SELECT n_users, string_agg(title, ' ' ORDER BY title) AS titles FROM title_counts GROUP BY n_users
