SELECT n_users, string_agg(title, ' ' ORDER BY title) AS titles
FROM line_title_counts
GROUP BY n_users
