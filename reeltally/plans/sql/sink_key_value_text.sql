SELECT row_number() OVER (ORDER BY n_users) AS line_no, n_users::VARCHAR AS line_key,
       replace(string_agg(title, ' ' ORDER BY title), chr(10), ' ') AS line_value
FROM title_counts
GROUP BY n_users
