SELECT office_id, count(*) FILTER (WHERE is_request) AS requests,
       count(*) FILTER (WHERE is_response) AS responses, count(*) FILTER (WHERE is_booking) AS bookings
FROM parsed GROUP BY 1
