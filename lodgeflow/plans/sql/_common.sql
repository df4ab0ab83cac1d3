-- Shared definitions for the expected-result queries, written for DuckDB over the
-- tables fe_log_lines, booking_blobs, hotel_properties and travel_offices.
pos AS (
  SELECT DISTINCT log_file, line_no, line FROM fe_log_lines
),
rel AS (
  SELECT log_file, line_no, line,
         contains(line, '<name>OTA_HotelAvailRQ</name>') AS is_request,
         contains(line, '<name>OTA_HotelAvailRS</name>') AS is_response,
         contains(line, 'HBTLCR') AS is_booking
  FROM pos
  WHERE contains(line, 'HBTLCR')
     OR ((contains(line, '<name>OTA_HotelAvailRQ</name>') OR contains(line, '<name>OTA_HotelAvailRS</name>'))
         AND contains(line, 'id="OTA2011B_APD"') AND contains(line, 'EchoToken="MultiSingle"'))
),
tagged AS (
  SELECT *,
         regexp_extract(line, '\[PFX:\s[0-9A-Za-z#$:/-]*\]', 0) AS tag0,
         regexp_extract(line, '<SAP\s[A-Za-z0-9\s"=_$#/-]*/>', 0) AS sap0
  FROM rel
),
tagparts AS (
  SELECT *,
         CASE WHEN tag0 = '' THEN 0 ELSE length(tag0) - length(replace(tag0, ':', '')) END AS colons,
         regexp_extract(tag0, '^\[PFX:\s(.*)\]$', 1) AS body
  FROM tagged
),
parsed AS (
  SELECT log_file, line_no, line, is_request, is_response, is_booking,
    CASE WHEN tag0 = '' THEN 'NoDCXFound' ELSE tag0 END AS pfx_tag,
    colons AS pfx_colons,
    CASE colons WHEN 0 THEN 'noSimpleInfo' WHEN 1 THEN body WHEN 3 THEN split_part(body, ':', 1) ELSE 'not0_1_3' END AS simple_info,
    CASE WHEN colons IN (0, 1) THEN 'noDCXid' WHEN colons = 3 THEN split_part(body, ':', 2) ELSE 'not0_1_3' END AS dcx_id,
    CASE WHEN colons = 3 THEN split_part(body, ':', 3) ELSE 'NoSeqNbFound' END AS seq_nb,
    CASE WHEN regexp_matches(line, '[0-9]{4}/[0-9]{2}/[0-9]{2}\s[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN replace(regexp_extract(line, '[0-9]{4}/[0-9]{2}/[0-9]{2}\s[0-9]{2}:[0-9]{2}:[0-9]{2}', 0), '/', '-')
         ELSE '1970-01-01 12:00:00' END AS generate_time,
    CASE WHEN regexp_matches(line, '<OFFICEID VALUE="[A-Za-z0-9-]*"') THEN regexp_extract(line, '<OFFICEID VALUE="([A-Za-z0-9-]*)"', 1) ELSE 'noOfficeIdFound' END AS office_id,
    CASE WHEN regexp_matches(line, '<ORGANIZATION VALUE="[A-Za-z0-9-]*"') THEN regexp_extract(line, '<ORGANIZATION VALUE="([A-Za-z0-9-]*)"', 1) ELSE 'noOrganizationFound' END AS organization,
    CASE WHEN regexp_matches(line, '<COUNTRY VALUE="[A-Za-z0-9-]*"') THEN regexp_extract(line, '<COUNTRY VALUE="([A-Za-z0-9-]*)"', 1) ELSE 'noCountryFound' END AS country,
    CASE WHEN regexp_matches(sap0, 'NAME="[A-Za-z0-9_$#/-]*"') THEN regexp_extract(sap0, 'NAME="([A-Za-z0-9_$#/-]*)"', 1) ELSE 'noSAPNameFound' END AS sap_name,
    CASE WHEN regexp_matches(sap0, 'TYPE="[A-Za-z0-9_$#/-]*"') THEN regexp_extract(sap0, 'TYPE="([A-Za-z0-9_$#/-]*)"', 1) ELSE 'noSAPTypeFound' END AS sap_type,
    CASE WHEN regexp_matches(sap0, 'PRODUCT="[A-Za-z0-9_$#/-]*"') THEN regexp_extract(sap0, 'PRODUCT="([A-Za-z0-9_$#/-]*)"', 1) ELSE 'noSAPProductFound' END AS sap_product,
    CASE WHEN regexp_matches(line, '<SIGN VALUE="[A-Za-z0-9_$#/-]*"/>') THEN regexp_extract(line, '<SIGN VALUE="([A-Za-z0-9_$#/-]*)"/>', 1) ELSE 'noSignValueFound' END AS sign_value,
    CASE WHEN regexp_matches(line, 'Count="[0-9]{1,2}"/>') THEN regexp_extract(line, 'Count="([0-9]{1,2})"/>', 1) ELSE '-1' END AS guest_count,
    CASE WHEN regexp_matches(line, 'Start="[0-9]{4}-[0-9]{2}-[0-9]{2}"') THEN regexp_extract(line, 'Start="([0-9]{4}-[0-9]{2}-[0-9]{2})"', 1) ELSE 'noCheckinDateFound' END AS checkin_date,
    CASE WHEN regexp_matches(line, 'StartDateWindow DOW="[A-Za-z]{3}"') THEN regexp_extract(line, 'StartDateWindow DOW="([A-Za-z]{3})"', 1) ELSE 'noCheckinDayFound' END AS checkin_dow,
    CASE WHEN regexp_matches(line, 'End="[0-9]{4}-[0-9]{2}-[0-9]{2}"') THEN regexp_extract(line, 'End="([0-9]{4}-[0-9]{2}-[0-9]{2})"', 1) ELSE 'noCheckoutDateFound' END AS checkout_date,
    CASE WHEN regexp_matches(line, 'EndDateWindow DOW="[A-Za-z]{3}"') THEN regexp_extract(line, 'EndDateWindow DOW="([A-Za-z]{3})"', 1) ELSE 'noCheckoutDayFound' END AS checkout_dow,
    CASE WHEN regexp_matches(line, 'HotelCityCode="[A-Z]{3}"') THEN regexp_extract(line, 'HotelCityCode="([A-Z]{3})"', 1) ELSE 'noCityCodeFound' END AS city_code,
    CASE WHEN regexp_matches(line, 'HotelCode="[A-Z0-9]*"') THEN regexp_extract(line, 'HotelCode="([A-Z0-9]*)"', 1) ELSE 'noPropertyIdFound' END AS property_id,
    CASE WHEN regexp_matches(line, 'ChainCode="[A-Z]{2}"') THEN regexp_extract(line, 'ChainCode="([A-Z]{2})"', 1) ELSE 'noChainCodeFound' END AS chain_code,
    CASE WHEN NOT is_booking THEN NULL
         WHEN regexp_matches(line, 'RCI\+[0-9A-Z]{2,3}:[0-9A-Z]{8,}:') THEN regexp_extract(line, 'RCI\+([0-9A-Z]{2,3}):[0-9A-Z]{8,}:', 1) ELSE 'NoCCFound' END AS booking_chain,
    CASE WHEN NOT is_booking THEN NULL
         WHEN regexp_matches(line, 'RCI\+[0-9A-Z]{2,3}:[0-9A-Z]{8,}:') THEN regexp_extract(line, 'RCI\+[0-9A-Z]{2,3}:([0-9A-Z]{8,}):', 1) ELSE 'NoConfirmationNumberFound' END AS confirmation_number,
    is_request AND length(line) - length(replace(line, '<HotelRef', '')) = length('<HotelRef')
               AND length(line) - length(replace(line, 'HotelCode=', '')) = length('HotelCode=') AS is_single,
    is_response AND contains(line, '<RoomStays') AND contains(line, 'AvailabilityStatus="AvailableForSale"') AS room_gate,
    is_response AND contains(line, '<HotelStay') AND contains(line, '</HotelStays>') AND contains(line, 'TimeSpan') AS hotel_gate
  FROM tagparts
),
single_keys AS (
  SELECT DISTINCT dcx_id, seq_nb FROM parsed WHERE is_single
),
classes AS (
  SELECT p.log_file, p.line_no, p.dcx_id, p.seq_nb, k.dcx_id IS NOT NULL AS is_single_rs,
         p.room_gate, p.hotel_gate, p.generate_time
  FROM parsed p LEFT JOIN single_keys k ON p.dcx_id = k.dcx_id AND p.seq_nb = k.seq_nb
  WHERE p.is_response
),
t1 AS (
  SELECT dcx_id, seq_nb, guest_count, office_id, organization, country, sap_name, sap_type,
         sap_product, sign_value, generate_time, 'isSingleRQ' AS request_class
  FROM parsed WHERE is_request AND is_single
),
t2 AS (
  SELECT dcx_id, seq_nb, guest_count, office_id, organization, country, sap_name, sap_type,
         sap_product, sign_value, generate_time, 'isNotSingleRQ' AS request_class
  FROM parsed WHERE is_request AND NOT is_single
),
room_lists AS (
  SELECT c.log_file, c.line_no, string_split(regexp_replace(split_part(p.line, '<RoomStays', 2), '(</RoomStay>)+$', ''), '</RoomStay>') AS pieces
  FROM classes c JOIN parsed p USING (log_file, line_no)
  WHERE c.is_single_rs AND c.room_gate
),
room_kept AS (
  SELECT log_file, line_no,
         CASE WHEN contains(pieces[len(pieces)], '<\/RoomStay>') THEN pieces ELSE list_slice(pieces, 1, len(pieces) - 1) END AS kept
  FROM room_lists
),
room_frags AS (
  SELECT log_file, line_no, unnest(kept) AS frag, unnest(generate_series(1, len(kept))) AS fragment_no
  FROM room_kept WHERE len(kept) > 0
),
room_rows AS (
  SELECT log_file, line_no, fragment_no,
    CASE WHEN regexp_matches(frag, 'BookingCode="[A-Za-z0-9.#*:]*"') THEN regexp_extract(frag, 'BookingCode="([A-Za-z0-9.#*:]*)"', 1) ELSE 'noBookingCodeFound' END AS booking_code,
    CASE WHEN regexp_matches(frag, 'RoomType="[A-Z0-9*\s]*"') THEN regexp_extract(frag, 'RoomType="([A-Z0-9*\s]*)"', 1) ELSE 'noRoomTypeFound' END AS room_type,
    CASE WHEN regexp_matches(frag, 'RoomTypeCode="[A-Z0-9*]*"') THEN regexp_extract(frag, 'RoomTypeCode="([A-Z0-9*]*)"', 1) ELSE 'noRoomTypeFound' END AS room_type_code,
    CASE WHEN regexp_matches(frag, 'RatePlanCode="[A-Z0-9]*"') THEN regexp_extract(frag, 'RatePlanCode="([A-Z0-9]*)"', 1) ELSE 'noRateCodeFound' END AS rate_code
  FROM room_frags
),
hotel_lists AS (
  SELECT c.log_file, c.line_no, string_split(regexp_replace(split_part(p.line, '</HotelStays>', 1), '(</HotelStay>)+$', ''), '</HotelStay>') AS pieces
  FROM classes c JOIN parsed p USING (log_file, line_no)
  WHERE NOT c.is_single_rs AND c.hotel_gate
),
hotel_frags AS (
  SELECT log_file, line_no, unnest(pieces) AS frag, unnest(generate_series(1, len(pieces))) AS fragment_no
  FROM hotel_lists
),
hotel_rows AS (
  SELECT log_file, line_no, fragment_no,
    CASE WHEN regexp_matches(frag, 'HotelCityCode="[A-Z]{3}"') THEN regexp_extract(frag, 'HotelCityCode="([A-Z]{3})"', 1) ELSE 'noCityCodeFound' END AS city_code,
    CASE WHEN regexp_matches(frag, 'HotelCode="[A-Z0-9]*"') THEN regexp_extract(frag, 'HotelCode="([A-Z0-9]*)"', 1) ELSE 'noPropertyIdFound' END AS property_id,
    CASE WHEN regexp_matches(frag, 'ChainCode="[A-Z]{2}"') THEN regexp_extract(frag, 'ChainCode="([A-Z]{2})"', 1) ELSE 'noChainCodeFound' END AS chain_code
  FROM hotel_frags
),
t3 AS (
  SELECT DISTINCT p.dcx_id, p.seq_nb, p.office_id, p.organization, p.country, p.city_code, p.property_id,
         p.chain_code, p.checkin_date, p.checkin_dow, p.checkout_date, p.checkout_dow, p.sap_name,
         p.sap_type, p.sap_product, p.sign_value, r.booking_code, r.room_type, r.room_type_code,
         r.rate_code, p.generate_time
  FROM room_rows r JOIN parsed p USING (log_file, line_no)
),
t4 AS (
  SELECT DISTINCT p.dcx_id, p.seq_nb, p.office_id, p.organization, p.country, h.city_code, h.property_id,
         h.chain_code, p.checkin_date, p.checkin_dow, p.checkout_date, p.checkout_dow, p.sap_name,
         p.sap_type, p.sap_product, p.sign_value, p.generate_time
  FROM hotel_rows h JOIN parsed p USING (log_file, line_no)
),
events AS (
  SELECT DISTINCT dcx_id, booking_chain AS chain_code, confirmation_number, sap_name, sap_type,
         sap_product, sign_value, generate_time
  FROM parsed WHERE is_booking
),
blob_pos AS (
  SELECT DISTINCT blob_file, line_no, line, replace(line, '""', '"') AS fixed FROM booking_blobs
),
blob_checked AS (
  SELECT *,
         CASE WHEN NOT json_valid(fixed) THEN NULL
              WHEN json_type(fixed::JSON) = 'OBJECT' THEN [fixed::JSON]
              WHEN json_type(fixed::JSON) = 'ARRAY' THEN CAST(json_extract(fixed::JSON, '$[*]') AS JSON[])
              ELSE NULL END AS objs
  FROM blob_pos
),
blob_good AS (
  SELECT * FROM blob_checked
  WHERE objs IS NOT NULL AND len(list_filter(objs, lambda o: json_type(o) <> 'OBJECT')) = 0
),
records AS (
  SELECT json_extract_string(o, '$.chain_code') AS chain_code,
         json_extract_string(o, '$.image.confirmation_number') AS confirmation_number,
         json_extract_string(o, '$.property_city') AS property_city,
         json_extract_string(o, '$.property_code') AS property_code,
         json_extract_string(o, '$.image.originator.amadeus_office_id') AS office_id,
         json_extract_string(o, '$.image.distrib_history_status.transaction_type') AS transaction_type,
         json_extract_string(o, '$.image.roomstay.booking_code') AS booking_code,
         json_extract_string(o, '$.image.roomstay.product.code') AS product_code,
         json_extract_string(o, '$.image.roomstay.rate_plan.code') AS rate_code
  FROM (SELECT unnest(objs) AS o FROM blob_good)
),
sells AS (
  SELECT * FROM records WHERE transaction_type = 'sell   '
),
t5 AS (
  SELECT e.dcx_id, e.chain_code, s.property_city, s.property_code, s.office_id, s.booking_code,
         s.product_code, s.rate_code, e.sap_name, e.sap_type, e.sap_product, e.sign_value, e.generate_time
  FROM sells s JOIN events e ON s.confirmation_number = e.confirmation_number
)
