SELECT file_id, line_no, year, tmax, tmin FROM cut_readings
