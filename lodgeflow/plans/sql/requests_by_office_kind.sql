SELECT CASE WHEN o.office_id IS NULL THEN 'unlisted' ELSE o.office_kind END AS office_kind,
       o.country_code, count(*) AS requests
FROM (SELECT office_id FROM t1 UNION ALL SELECT office_id FROM t2) q
LEFT JOIN travel_offices o ON q.office_id = o.office_id
GROUP BY 1, 2
