-- The valid lines of other archives' yearly extremes.
SELECT file_id, line_no, folder, fields[1] AS year,
       try_cast(fields[2] AS DOUBLE) + 0.0 AS max_temp, try_cast(fields[3] AS DOUBLE) + 0.0 AS min_temp
FROM (
    SELECT *, regexp_split_to_array(regexp_replace(raw_line, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '[\s\v]') AS fields
    FROM extremes_lines
)
WHERE 2 = len([
    field FOR field IN fields[2:3]
    IF field = 'NULL'
       OR regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(try_cast(field AS DOUBLE))
])
