SELECT dcx_id, seq_nb, request_time, response_time,
       CAST(epoch(strptime(response_time, '%Y-%m-%d %H:%M:%S')) - epoch(strptime(request_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS latency_seconds
FROM (
  SELECT dcx_id, seq_nb, min(generate_time) FILTER (WHERE is_request) AS request_time,
         min(generate_time) FILTER (WHERE is_response) AS response_time
  FROM parsed
  WHERE dcx_id NOT IN ('noDCXid', 'not0_1_3') AND generate_time <> '1970-01-01 12:00:00'
    AND regexp_matches(generate_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND TRY_STRPTIME(generate_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY 1, 2
) WHERE request_time IS NOT NULL AND response_time IS NOT NULL
