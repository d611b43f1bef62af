WITH lines AS (
    SELECT folder, visit_date, user_name, (max(arrived_at) OVER ())::DATE - arrived_at::DATE > 365 AS purged
    FROM access_lines LEFT JOIN (SELECT DISTINCT file_id, line_no, visit_date, user_name FROM visits) USING (file_id, line_no)
)
SELECT folder, visit_date, count(*) FILTER (purged) AS purged_lines, count(*) FILTER (NOT purged) AS kept_lines,
       count(DISTINCT user_name) FILTER (NOT purged) AS kept_users
FROM lines
GROUP BY ALL
