WITH RECURSIVE popular AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_likers,
           (SELECT count(DISTINCT user_id) FROM likes) AS n_all
    FROM likes
    QUALIFY n_likers >= 20
),
holders AS (
    SELECT user_id, [movie_id] AS ids, n_likers::DOUBLE AS by_chance FROM popular
    UNION ALL
    SELECT user_id, list_append(ids, movie_id), by_chance * n_likers / n_all
    FROM holders JOIN popular USING (user_id)
    WHERE movie_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, movie_id) >= 20
)
SELECT array_to_string(ids, ',') AS movie_ids, len(ids)::INTEGER AS n_movies,
       count(*) AS n_users, count(*) / any_value(by_chance) AS lift
FROM holders WHERE len(ids) >= 2
GROUP BY ids
