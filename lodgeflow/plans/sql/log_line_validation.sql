SELECT log_file, line_no, problem FROM (
  SELECT log_file, line_no, 'no_tag' AS problem FROM parsed WHERE dcx_id = 'noDCXid' AND pfx_colons = 0
  UNION ALL SELECT log_file, line_no, 'short_tag' FROM parsed WHERE pfx_colons = 1
  UNION ALL SELECT log_file, line_no, 'bad_tag' FROM parsed WHERE dcx_id = 'not0_1_3'
  UNION ALL SELECT log_file, line_no, 'no_time' FROM parsed WHERE generate_time = '1970-01-01 12:00:00'
  UNION ALL SELECT log_file, line_no, 'no_office' FROM parsed WHERE office_id IN ('noOfficeIdFound', '')
)
