SELECT office_id, count(*) AS requests
FROM (SELECT office_id FROM t1 UNION ALL SELECT office_id FROM t2)
WHERE office_id NOT IN ('noOfficeIdFound', '') AND office_id NOT IN (SELECT office_id FROM travel_offices)
GROUP BY 1
