SELECT log_file, line_no, dcx_id, seq_nb, is_single_rs AS is_single, room_gate, hotel_gate FROM classes
