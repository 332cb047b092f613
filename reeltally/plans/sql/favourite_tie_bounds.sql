WITH tied AS (
    SELECT user_id, movie_id, coalesce(title, '') AS title
    FROM highest LEFT JOIN titles USING (movie_id)
    WHERE rating > 0
    QUALIFY rank() OVER (PARTITION BY user_id ORDER BY rating DESC) = 1
),
stakes AS (
    SELECT title, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS fraction,
           min(movie_id) = min(min(movie_id)) OVER (PARTITION BY user_id) AS is_chosen
    FROM tied GROUP BY user_id, title
)
SELECT title, count(*) FILTER (fraction = 1) AS n_least, count(*) AS n_most,
       count(*) FILTER (is_chosen) AS n_chosen, sum(fraction) AS n_expected
FROM stakes GROUP BY title
