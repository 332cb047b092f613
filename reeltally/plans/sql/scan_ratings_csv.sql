SELECT file_name, line_no, user_id, movie_id, rating_raw FROM rating_lines
