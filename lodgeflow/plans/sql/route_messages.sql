SELECT log_file, line_no, is_request, is_response, is_booking FROM rel
