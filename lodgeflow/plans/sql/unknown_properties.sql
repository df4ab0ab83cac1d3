SELECT property_id, count(*) AS offer_rows, count(DISTINCT (dcx_id, seq_nb)) AS responses
FROM (SELECT property_id, dcx_id, seq_nb FROM t3 UNION ALL SELECT property_id, dcx_id, seq_nb FROM t4)
WHERE property_id <> 'noPropertyIdFound' AND property_id NOT IN (SELECT property_id FROM hotel_properties)
GROUP BY 1
