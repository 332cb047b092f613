SELECT n_users, title FROM title_counts ORDER BY n_users, title
