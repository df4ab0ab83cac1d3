SELECT log_file, line_no, dcx_id, seq_nb FROM parsed q
WHERE is_request AND is_single AND dcx_id NOT IN ('noDCXid', 'not0_1_3')
  AND NOT EXISTS (SELECT 1 FROM parsed r WHERE r.is_response AND r.dcx_id = q.dcx_id AND r.seq_nb = q.seq_nb)
