-- The valid lines of the login logs.
SELECT file_id, line_no, folder, arrived_at, fields[1] AS user_name, fields[2] AS access_date
FROM (SELECT *, string_split(rtrim(raw_line, ','), ',') AS fields FROM access_lines)
WHERE len(fields) >= 2
