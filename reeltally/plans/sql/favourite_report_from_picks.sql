SELECT n_users, string_agg(title, ' ' ORDER BY title) AS titles
FROM (
    SELECT substr(line_text, strpos(line_text, chr(9)) + 1) AS title, count(*) AS n_users
    FROM pick_lines
    WHERE contains(line_text, chr(9))
    GROUP BY title
)
GROUP BY n_users
