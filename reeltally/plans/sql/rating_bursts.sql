WITH votes AS (
    SELECT user_id, movie_id, make_timestamp(epoch_us(rated_at))::DATE AS rated_on,
           max(rating) AS rating
    FROM valid WHERE rated_at IS NOT NULL GROUP BY ALL
),
daily AS (
    SELECT movie_id, rated_on, count(*) AS n_raters, avg(rating) AS mean_rating,
           count(*) FILTER (n_movies = 1) AS n_single_use
    FROM (SELECT *, count(DISTINCT movie_id) OVER (PARTITION BY user_id) AS n_movies FROM votes)
    GROUP BY ALL
)
SELECT * FROM (
    SELECT movie_id, rated_on, n_raters,
           (
               SELECT count(*) FROM votes
               WHERE votes.movie_id = daily.movie_id
                 AND daily.rated_on - votes.rated_on BETWEEN 1 AND 28
           ) AS n_before,
           mean_rating, n_single_use
    FROM daily WHERE n_raters >= 20
)
WHERE 28 * n_raters >= 5 * n_before
