SELECT office_id, property_city, count(*) AS reservations FROM t5 GROUP BY 1, 2
