SELECT property_id, count(*) AS offer_rows, count(DISTINCT room_type) AS room_types,
       count(DISTINCT rate_code) AS rate_codes, count(*) FILTER (WHERE booking_code = 'noBookingCodeFound') AS closed_rows
FROM t3 GROUP BY 1
