SELECT movie_id, rated_on, count(*) FILTER (NOT is_late) AS n_ratings,
       avg(rating) FILTER (NOT is_late) AS mean_rating, count(*) FILTER (is_late) AS n_late
FROM (SELECT *, received_at > rated_at + INTERVAL 48 HOUR AS is_late FROM rate_events)
GROUP BY movie_id, rated_on
