SELECT office_id, substr(generate_time, 1, 13) || ':00:00' AS hour_start,
       count(*) FILTER (WHERE request_class = 'isSingleRQ') AS single_requests,
       count(*) FILTER (WHERE request_class = 'isNotSingleRQ') AS multi_requests
FROM (SELECT * FROM t1 UNION ALL SELECT * FROM t2) GROUP BY 1, 2
