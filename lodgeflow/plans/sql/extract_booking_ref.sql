SELECT log_file, line_no, booking_chain AS chain_code, confirmation_number FROM parsed WHERE is_booking
