-- The valid lines of other senders' daily counts.
SELECT file_id, line_no, folder, arrived_at, fields[1] AS access_date, try_cast(fields[2] AS BIGINT) AS access_count
FROM (SELECT *, string_split(raw_line, chr(9)) AS fields FROM count_lines)
WHERE regexp_full_match(fields[2], '[+-]?[0-9]+') AND try_cast(fields[2] AS BIGINT) IS NOT NULL
