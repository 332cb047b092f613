WITH submissions AS (
    SELECT DISTINCT user_id, movie_id, rated_at FROM valid WHERE rated_at IS NOT NULL
),
counted AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id, movie_id) AS n_submissions,
           count(*) OVER (
               PARTITION BY user_id, movie_id ORDER BY epoch_us(rated_at)
               RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
           ) AS peak_24h,
           rated_at AS peak_at
    FROM submissions
)
SELECT * FROM counted WHERE peak_24h >= 5
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY peak_24h DESC, peak_at) = 1
