-- Station lines with a real date and a well-formed high and low, at full precision.
SELECT file_id, line_no, folder, arrived_at, fields, fields[1] AS station,
       try_strptime(fields[3], '%Y%m%d')::DATE AS obs_date,
       CASE WHEN fields[18] NOT LIKE '999%' THEN try_cast(rtrim(fields[18], '*') AS DECIMAL(9, 1)) END AS high,
       CASE WHEN fields[19] NOT LIKE '999%' THEN try_cast(rtrim(fields[19], '*') AS DECIMAL(9, 1)) END AS low
FROM station_fields
WHERE regexp_full_match(fields[3], '(19|20)[0-9]{6}') AND try_strptime(fields[3], '%Y%m%d') IS NOT NULL
  AND regexp_full_match(fields[18], '-?[0-9]{1,4}\.[0-9]\*?')
  AND regexp_full_match(fields[19], '-?[0-9]{1,4}\.[0-9]\*?')
