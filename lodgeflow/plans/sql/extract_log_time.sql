SELECT log_file, line_no, generate_time FROM parsed
