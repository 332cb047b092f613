SELECT r.event_id AS rate_event_id, w.event_id AS withdraw_event_id, user_id, movie_id,
       r.rated_at, w.rated_at AS withdrawn_at
FROM complete_events r JOIN withdraw_events w USING (user_id, movie_id)
WHERE r.change_kind = 'rate' AND w.rated_at BETWEEN r.rated_at AND r.rated_at + INTERVAL 1 HOUR
