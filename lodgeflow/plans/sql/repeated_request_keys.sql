SELECT dcx_id, seq_nb, count(*) AS request_lines, count(DISTINCT line) AS distinct_texts
FROM parsed WHERE is_request GROUP BY 1, 2 HAVING count(*) > 1
