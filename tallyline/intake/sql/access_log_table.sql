SELECT file_id, line_no, user_name, access_date, strftime(arrived_at, '%Y-%m') AS arrival_month FROM access_log
