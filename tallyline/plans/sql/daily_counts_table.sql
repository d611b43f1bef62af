SELECT file_id, line_no, access_date, access_count FROM daily_counts
