SELECT log_file, line_no, guest_count FROM parsed
