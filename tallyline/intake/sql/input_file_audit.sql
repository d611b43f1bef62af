WITH lines AS (
    SELECT 'text_lines' AS source_table, file_id, line_no FROM text_lines
    UNION ALL SELECT 'access_lines', file_id, line_no FROM access_lines
    UNION ALL SELECT 'count_lines', file_id, line_no FROM count_lines
    UNION ALL SELECT 'station_lines', file_id, line_no FROM station_lines
    UNION ALL SELECT 'extremes_lines', file_id, line_no FROM extremes_lines
)
SELECT source_table, file_id, count(*) AS row_count, count(*) - count(DISTINCT line_no) AS repeated_rows,
       max(line_no) AS last_line_no,
       greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (line_no >= 1) AS lost_lines
FROM lines
GROUP BY source_table, file_id
HAVING repeated_rows > 0 OR lost_lines > 0
