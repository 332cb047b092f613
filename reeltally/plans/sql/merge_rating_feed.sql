SELECT * FROM (
    SELECT user_id, movie_id, rating, rated_at, event_id FROM rate_events
    UNION ALL SELECT user_id, movie_id, NULL, rated_at, event_id FROM withdraw_events
    UNION ALL SELECT user_id, movie_id, rating, rated_at, NULL FROM valid
)
QUALIFY rating IS NOT NULL AND row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC
) = 1
