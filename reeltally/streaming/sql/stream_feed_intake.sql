SELECT event_id, user_id, movie_id, change_kind, rating, coalesce(title, '') AS title,
       CASE WHEN change_kind IS NULL OR change_kind NOT IN ('rate', 'withdraw') THEN 'bad_kind'
            WHEN user_id IS NULL OR movie_id IS NULL THEN 'no_id'
            WHEN rated_at IS NULL THEN 'no_time'
            WHEN change_kind = 'rate' AND rating IS NULL THEN 'bad_rating'
            ELSE 'ok' END AS verdict
FROM feed_events LEFT JOIN titles USING (movie_id)
