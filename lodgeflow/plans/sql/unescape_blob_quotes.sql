SELECT blob_file, line_no, fixed AS line FROM blob_pos
