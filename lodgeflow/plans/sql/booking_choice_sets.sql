, sold AS (
  SELECT e.dcx_id, e.confirmation_number, e.generate_time AS booking_time, s.booking_code AS sold_code, h.property_id AS sold_hotel
  FROM events e JOIN sells s ON s.confirmation_number = e.confirmation_number
  LEFT JOIN hotel_properties h
    ON h.chain_code = e.chain_code AND h.city_code = s.property_city AND h.property_code = s.property_code
  WHERE e.dcx_id NOT IN ('noDCXid', 'not0_1_3') AND e.confirmation_number <> 'NoConfirmationNumberFound'
    AND e.generate_time <> '1970-01-01 12:00:00' AND try_cast(e.generate_time AS TIMESTAMP) IS NOT NULL
), offers AS (
  SELECT * FROM t3 WHERE generate_time <> '1970-01-01 12:00:00' AND try_cast(generate_time AS TIMESTAMP) IS NOT NULL
)
SELECT s.dcx_id, s.confirmation_number, s.booking_time, o.property_id, o.checkin_date, o.checkout_date, o.booking_code,
       o.room_type, o.rate_code, max(o.generate_time) AS last_shown,
       bool_or(coalesce(s.sold_hotel = o.property_id, false)) AS hotel_booked,
       bool_or(coalesce(s.sold_hotel = o.property_id AND s.sold_code = o.booking_code, false)) AS room_booked
FROM sold s JOIN offers o ON o.dcx_id = s.dcx_id AND o.generate_time <= s.booking_time
GROUP BY ALL
