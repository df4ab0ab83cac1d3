SELECT log_file, line_no, CAST(fragment_no AS INTEGER) AS fragment_no, booking_code, room_type, room_type_code, rate_code FROM room_rows
