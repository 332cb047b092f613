SELECT folder, file_name, line_no, split_part(line_text, chr(9), 1) AS line_key,
       regexp_replace(line_text, '^[^\t]*\t?', '') AS line_value
FROM pick_lines
