SELECT file_name, line_no, try_cast(movie_id AS BIGINT) AS movie_id, title, genres
FROM catalogue_lines
WHERE regexp_full_match(catalogue_lines.movie_id, '[0-9]{1,18}')
