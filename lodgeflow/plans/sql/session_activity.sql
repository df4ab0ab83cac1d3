SELECT dcx_id, count(*) FILTER (WHERE is_request) AS requests,
       count(*) FILTER (WHERE is_response) AS responses, count(*) FILTER (WHERE is_booking) AS bookings,
       min(generate_time) FILTER (WHERE generate_time <> '1970-01-01 12:00:00') AS first_time,
       max(generate_time) FILTER (WHERE generate_time <> '1970-01-01 12:00:00') AS last_time
FROM parsed WHERE dcx_id NOT IN ('noDCXid', 'not0_1_3') GROUP BY 1
