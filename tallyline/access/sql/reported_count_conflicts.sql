SELECT folder, access_date,
       first(access_count ORDER BY arrived_at, file_id, line_no) AS first_count,
       last(access_count ORDER BY arrived_at, file_id, line_no) AS latest_count,
       min(access_count) AS lowest_count, max(access_count) AS highest_count,
       (max(arrived_at)::DATE - min(arrived_at)::DATE)::INT AS days_apart
FROM daily_counts
GROUP BY folder, access_date
HAVING count(DISTINCT access_count) > 1
