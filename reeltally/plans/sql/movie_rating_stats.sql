SELECT movie_id, coalesce(title, '') AS title, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_raters, avg(rating) AS mean_rating,
       stddev_samp(rating) AS sd_rating, median(rating) AS median_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM valid LEFT JOIN titles USING (movie_id)
GROUP BY ALL
