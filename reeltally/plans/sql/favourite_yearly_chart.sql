WITH picks AS (
    SELECT year(make_timestamp(epoch_us(rated_at)))::INTEGER AS chart_year, movie_id
    FROM valid WHERE rating > 0 AND rated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, chart_year ORDER BY rating DESC, movie_id) = 1
),
places AS (
    SELECT chart_year, movie_id, count(*) AS n_fans,
           row_number() OVER (PARTITION BY chart_year ORDER BY count(*) DESC, movie_id) AS place
    FROM picks GROUP BY chart_year, movie_id
)
SELECT own.chart_year, own.place, own.movie_id, coalesce(title, '') AS title, own.n_fans,
       earlier.place AS previous_place
FROM places own
LEFT JOIN titles USING (movie_id)
LEFT JOIN places earlier
    ON earlier.movie_id = own.movie_id AND earlier.chart_year = own.chart_year - 1
WHERE own.place <= 20
