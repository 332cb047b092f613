SELECT movie_id, coalesce(title, '') AS title, coalesce(genres, '') AS genres, edit_id
FROM sound_edits
QUALIFY change_kind = 'put'
    AND row_number() OVER (PARTITION BY movie_id ORDER BY edited_at DESC, edit_id DESC) = 1
UNION ALL
SELECT movie_id, coalesce(min(nullif(title, '')), ''), coalesce(min(nullif(genres, '')), ''), NULL
FROM movies ANTI JOIN sound_edits USING (movie_id)
WHERE movie_id IS NOT NULL
GROUP BY movie_id
