SELECT file_id, line_no, year, max_temp, min_temp FROM archived_extremes
