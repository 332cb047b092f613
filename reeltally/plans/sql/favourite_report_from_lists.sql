WITH picks AS (
    SELECT if(rating > 0, title, '') AS picked
    FROM list_entries LEFT JOIN numbers USING (rating_raw)
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY rating DESC NULLS LAST, movie_id NULLS LAST, title
    ) = 1
)
SELECT n_users, string_agg(picked, ' ' ORDER BY picked) AS titles
FROM (SELECT picked, count(*) AS n_users FROM picks GROUP BY picked)
GROUP BY n_users
