-- Definitions that the other queries in the sql folders build on.
WITH rating_lines AS (
    SELECT file_name, line_no, fields[1] AS user_id, fields[2] AS movie_id,
           fields[3] AS rating_raw, fields[4] AS time_raw
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM input_lines)
    WHERE NOT contains(file_name, 'movies') AND len(fields) >= 3 AND fields[2] <> 'movieId'
),
catalogue_lines AS (
    SELECT file_name, line_no, fields[1] AS movie_id,
           array_to_string(fields[2:-2], ',') AS title, fields[-1] AS genres
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM input_lines)
    WHERE contains(file_name, 'movies') AND len(fields) >= 3 AND fields[1] <> 'movieId'
),
list_entries AS (
    SELECT pair.user_id, movie_id, coalesce(title, '') AS title, pair.rating_raw
    FROM (SELECT movie_id, title, unnest(pairs) AS pair FROM rating_lists)
    WHERE pair.user_id IS NOT NULL AND pair.rating_raw IS NOT NULL
),
numbers AS (
    SELECT rating_raw, try_cast(trim(rating_raw, ' ') AS DOUBLE) AS rating
    FROM (
        SELECT rating_raw FROM ratings UNION SELECT rating_raw FROM rating_feed
        UNION SELECT rating_raw FROM rating_lines UNION SELECT rating_raw FROM list_entries
    )
    WHERE regexp_full_match(rating_raw, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
      AND isfinite(rating)
),
parsed AS (
    SELECT user_id, movie_id, rating, rated_at FROM ratings LEFT JOIN numbers USING (rating_raw)
),
identified AS (SELECT * FROM parsed WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
valid AS (SELECT * FROM identified WHERE rating IS NOT NULL),
highest AS (SELECT user_id, movie_id, max(rating) AS rating FROM valid GROUP BY ALL),
likes AS (SELECT user_id, movie_id FROM highest WHERE rating >= 4),
titles AS (SELECT movie_id, min(title) AS title FROM movies WHERE title <> '' GROUP BY ALL),
genres AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> '' AND movie_id IS NOT NULL
),
best AS (
    SELECT user_id, movie_id, coalesce(title, '') AS title, rating
    FROM identified LEFT JOIN titles USING (movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC NULLS LAST, movie_id) = 1
),
favourites AS (SELECT * FROM best WHERE rating > 0),
fans AS (SELECT movie_id, title, count(*) AS n_fans FROM favourites GROUP BY ALL),
title_counts AS (
    SELECT if(rating > 0, best.title, '') AS title, count(*) AS n_users FROM best GROUP BY 1
),
moments AS (
    SELECT DISTINCT user_id, rated_at,
           (min({'negated': -rating, 'id': movie_id}) OVER so_far).id AS favourite
    FROM valid WHERE rating > 0 AND rated_at IS NOT NULL
    WINDOW so_far AS (PARTITION BY user_id ORDER BY rated_at)
),
switches AS (
    SELECT *, lag(favourite) OVER (PARTITION BY user_id ORDER BY rated_at) AS previous_movie_id
    FROM moments
    QUALIFY favourite IS DISTINCT FROM previous_movie_id
),
best_lines AS (
    SELECT user_id, rating, coalesce(title, '') AS title
    FROM rating_lines
    LEFT JOIN numbers USING (rating_raw)
    LEFT JOIN (
        SELECT movie_id, min(title) AS title FROM catalogue_lines WHERE title <> '' GROUP BY ALL
    ) USING (movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC NULLS LAST, movie_id) = 1
),
line_title_counts AS (
    SELECT if(rating > 0, best_lines.title, '') AS title, count(*) AS n_users
    FROM best_lines GROUP BY 1
),
feed_events AS (SELECT DISTINCT * FROM rating_feed LEFT JOIN numbers USING (rating_raw)),
complete_events AS (
    SELECT *, make_timestamp(epoch_us(rated_at))::DATE AS rated_on FROM feed_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
),
rate_events AS (SELECT * FROM complete_events WHERE change_kind = 'rate' AND rating IS NOT NULL),
withdraw_events AS (SELECT * FROM complete_events WHERE change_kind = 'withdraw'),
sound_edits AS (
    SELECT DISTINCT * FROM movie_edits
    WHERE movie_id IS NOT NULL AND change_kind IN ('put', 'delete')
)
