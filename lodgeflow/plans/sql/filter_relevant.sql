SELECT log_file, line_no, line FROM rel
