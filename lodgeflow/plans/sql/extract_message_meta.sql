SELECT log_file, line_no,
  CASE WHEN NOT contains(line, 'Len=') THEN 0
       ELSE TRY_CAST(NULLIF(regexp_extract(line, 'Len=([0-9]*)', 1), '') AS INTEGER) END AS message_length,
  CASE WHEN regexp_matches(line, '<name>[A-Za-z0-9_]*</name></Service>') THEN regexp_extract(line, '<name>[A-Za-z0-9_]*</name></Service>', 0) ELSE 'noServiceNameFound' END AS service_name,
  CASE WHEN regexp_matches(line, '\sid="[A-Z0-9_]*"><name>') THEN regexp_extract(line, '\sid="[A-Z0-9_]*"><name>', 0) ELSE 'noServiceIdFound' END AS service_id,
  CASE WHEN regexp_matches(line, '\sEchoToken="[A-Za-z0-9_]*"\s') THEN regexp_extract(line, '\sEchoToken="[A-Za-z0-9_]*"\s', 0) ELSE 'noEchoTokenFound' END AS echo_token
FROM rel
