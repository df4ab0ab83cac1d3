SELECT log_file, line_no,
       CAST((length(line) - length(replace(line, '<HotelRef', ''))) / length('<HotelRef') AS INTEGER) AS hotel_ref_count,
       CAST((length(line) - length(replace(line, 'HotelCode=', ''))) / length('HotelCode=') AS INTEGER) AS hotel_code_count
FROM rel
