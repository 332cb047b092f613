SELECT n_users, ((place - 1) // 1000)::INTEGER AS chunk_no, list(title ORDER BY title) AS titles
FROM (SELECT *, row_number() OVER (PARTITION BY n_users ORDER BY title) AS place FROM title_counts)
GROUP BY n_users, chunk_no
