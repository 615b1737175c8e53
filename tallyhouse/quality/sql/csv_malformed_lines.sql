SELECT file_name, line_position, reason, raw_line FROM csv_data_lines WHERE reason IS NOT NULL
