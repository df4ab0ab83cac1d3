SELECT e.dcx_id, e.confirmation_number, e.generate_time,
       (SELECT count(DISTINCT r.seq_nb) FROM parsed r
         WHERE r.is_response AND r.dcx_id = e.dcx_id AND r.generate_time <> '1970-01-01 12:00:00'
           AND regexp_matches(r.generate_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
           AND TRY_STRPTIME(r.generate_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
           AND r.generate_time <= e.generate_time) AS searches
FROM (SELECT DISTINCT dcx_id, confirmation_number, generate_time FROM events
      WHERE dcx_id NOT IN ('noDCXid', 'not0_1_3') AND confirmation_number <> 'NoConfirmationNumberFound'
        AND generate_time <> '1970-01-01 12:00:00') e
