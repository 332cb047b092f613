SELECT file_name, line_no, movie_id, title FROM catalogue_lines
