SELECT * FROM input_lines
WHERE NOT regexp_matches(
    line_text, if(contains(file_name, 'movies'), '^movieId,[^,]*,', '^[^,]*,movieId,')
)
