SELECT event_id, e.movie_id, rated_at,
       coalesce(
           CASE WHEN edit_id IS NULL THEN titles.title WHEN d.change_kind = 'put' THEN d.title END,
           ''
       ) AS title,
       edit_id
FROM feed_events e
LEFT JOIN titles USING (movie_id)
LEFT JOIN sound_edits d ON d.movie_id = e.movie_id AND edited_at <= rated_at
WHERE e.movie_id IS NOT NULL AND rated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY edited_at DESC, edit_id DESC) = 1
