SELECT file_name, line_no,
       try_cast(user_id AS BIGINT) AS user_id, try_cast(movie_id AS BIGINT) AS movie_id, rating,
       CASE WHEN regexp_full_match(time_raw, '[0-9]{1,10}') THEN to_timestamp(time_raw::BIGINT) END
           AS rated_at
FROM rating_lines LEFT JOIN numbers USING (rating_raw)
WHERE regexp_full_match(rating_lines.user_id, '[0-9]{1,18}')
  AND regexp_full_match(rating_lines.movie_id, '[0-9]{1,18}')
