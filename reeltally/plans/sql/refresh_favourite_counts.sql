WITH offered AS (
    SELECT * FROM valid UNION ALL SELECT user_id, movie_id, rating, rated_at FROM rate_events
),
later_picks AS (
    SELECT coalesce(title, '') AS title
    FROM offered LEFT JOIN titles USING (movie_id)
    WHERE rating > 0 AND NOT EXISTS (
        SELECT 1 FROM withdraw_events w
        WHERE w.user_id = offered.user_id AND w.movie_id = offered.movie_id
          AND (offered.rated_at IS NULL OR offered.rated_at <= w.rated_at)
    )
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) = 1
)
SELECT title, count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after
FROM (
    SELECT title, false AS is_after FROM favourites UNION ALL SELECT title, true FROM later_picks
)
GROUP BY title
HAVING n_before <> n_after
