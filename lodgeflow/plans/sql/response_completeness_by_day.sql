SELECT substr(generate_time, 1, 10) AS day,
       count(*) FILTER (WHERE is_single_rs) AS single_responses,
       count(*) FILTER (WHERE is_single_rs AND room_gate) AS single_usable,
       count(*) FILTER (WHERE NOT is_single_rs) AS multi_responses,
       count(*) FILTER (WHERE NOT is_single_rs AND hotel_gate) AS multi_usable
FROM classes GROUP BY 1
