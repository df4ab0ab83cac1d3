SELECT request_class, guest_count, count(*) AS requests
FROM (SELECT * FROM t1 UNION ALL SELECT * FROM t2) GROUP BY 1, 2
