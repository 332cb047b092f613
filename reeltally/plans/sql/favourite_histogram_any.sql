SELECT n_users, string_agg(title, ' ' ORDER BY title) AS titles
FROM (SELECT title, count(*) AS n_users FROM best WHERE rating IS NOT NULL GROUP BY title)
GROUP BY n_users
