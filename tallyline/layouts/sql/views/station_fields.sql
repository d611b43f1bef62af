-- Every station line, trimmed and split. Lists count from 1.
SELECT *, regexp_split_to_array(regexp_replace(raw_line, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '[\s\v]+') AS fields
FROM station_lines
