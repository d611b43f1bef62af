WITH malformed AS (
    SELECT 'access_lines' AS source_table, file_id, line_no, raw_line, true AS too_few, false AS short
    FROM access_lines ANTI JOIN access_log USING (file_id, line_no)
    UNION ALL
    SELECT 'count_lines', file_id, line_no, raw_line, len(string_split(rtrim(raw_line, chr(9)), chr(9))) < 2, false
    FROM count_lines ANTI JOIN daily_counts USING (file_id, line_no)
    UNION ALL
    SELECT 'station_lines', file_id, line_no, raw_line, len(fields) < 19,
           length(fields[3]) < 4 OR length(fields[18]) < 3 OR length(fields[19]) < 3
    FROM station_fields ANTI JOIN cut_readings USING (file_id, line_no)
    UNION ALL
    SELECT 'extremes_lines', file_id, line_no, raw_line,
           len(regexp_split_to_array(regexp_replace(raw_line, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '[\s\v]')) < 3, false
    FROM extremes_lines ANTI JOIN archived_extremes USING (file_id, line_no)
)
SELECT source_table, file_id, line_no, raw_line,
       CASE WHEN coalesce(raw_line, '') = '' THEN 'empty'
            WHEN too_few THEN 'too_few_fields'
            WHEN short THEN 'short_field'
            ELSE 'bad_number' END AS reason
FROM malformed
