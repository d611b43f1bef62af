-- The valid station lines, with temperatures cut to three characters.
SELECT file_id, line_no, left(fields[3], 4) AS year,
       try_cast(left(fields[18], 3) AS DOUBLE) + 0.0 AS tmax, try_cast(left(fields[19], 3) AS DOUBLE) + 0.0 AS tmin
FROM station_fields
WHERE length(fields[3]) >= 4 AND 2 = len([
    field FOR field IN fields[18:19]
    IF length(field) >= 3 AND regexp_full_match(left(field, 3), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][0-9]+)?')
])
