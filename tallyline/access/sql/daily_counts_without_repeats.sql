SELECT access_date, count(*) AS access_count, count(DISTINCT (file_id, line_no)) AS distinct_count,
       access_count - distinct_count AS repeated_count
FROM access_log
GROUP BY access_date
