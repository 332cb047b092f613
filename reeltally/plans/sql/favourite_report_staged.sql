SELECT row_number() OVER (ORDER BY n_users) AS line_no,
       n_users || chr(9) || string_agg(title, ' ' ORDER BY title) AS line_text
FROM line_title_counts
GROUP BY n_users
