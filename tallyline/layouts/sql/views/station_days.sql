-- The last report to arrive for each station and date.
SELECT station, obs_date, high, low, file_id, line_no, fields
FROM reports
QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
