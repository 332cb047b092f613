WITH classified AS (
    SELECT file_name, if(is_catalogue, 'movies', 'ratings') AS file_kind,
           CASE WHEN len(fields) < 3 THEN 'short'
                WHEN fields[if(is_catalogue, 1, 2)] = 'movieId' THEN 'header'
                WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'id'
                WHEN NOT is_catalogue AND NOT regexp_full_match(fields[2], '[0-9]{1,18}') THEN 'id'
                WHEN if(is_catalogue, fields[2:-2] = [''], rating IS NULL) THEN 'value'
                ELSE 'good' END AS fault
    FROM (
        SELECT file_name, contains(file_name, 'movies') AS is_catalogue,
               string_split(line_text, ',') AS fields
        FROM input_lines
    )
    LEFT JOIN numbers ON rating_raw = fields[3]
)
SELECT file_name, file_kind, count(*) AS n_lines,
       count(*) FILTER (fault = 'short') AS n_short,
       count(*) FILTER (fault = 'header') AS n_headers,
       count(*) FILTER (fault = 'id') AS n_bad_ids,
       count(*) FILTER (fault = 'value') AS n_bad_values,
       count(*) FILTER (fault = 'good') AS n_good,
       n_short = 0 AS passes_strict
FROM classified
GROUP BY file_name, file_kind
