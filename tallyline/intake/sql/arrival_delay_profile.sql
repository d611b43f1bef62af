WITH delays AS (
    SELECT 'access_lines' AS source_table, folder, (arrived_at::DATE - visit_date)::INT AS delay FROM visits
    UNION ALL
    SELECT 'station_lines', folder, (arrived_at::DATE - obs_date)::INT FROM reports
)
SELECT source_table, folder, count(*) AS row_count,
       count(*) FILTER (delay > 1) AS late_count, count(*) FILTER (delay < 0) AS early_count,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM delays
GROUP BY source_table, folder
