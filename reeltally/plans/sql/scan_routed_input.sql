SELECT *, if(contains(file_name, 'movies'), 'movies', 'ratings') AS file_kind FROM input_lines
