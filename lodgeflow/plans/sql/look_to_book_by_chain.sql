SELECT chain_code, coalesce(s.n, 0) AS shopped, coalesce(b.n, 0) AS booked,
       CASE WHEN coalesce(b.n, 0) > 0 THEN coalesce(s.n, 0) / b.n END AS look_to_book
FROM (SELECT chain_code, count(*) AS n FROM (SELECT DISTINCT chain_code, dcx_id, seq_nb FROM t3
      UNION SELECT DISTINCT chain_code, dcx_id, seq_nb FROM t4) GROUP BY 1) s
FULL OUTER JOIN (SELECT chain_code, count(*) AS n FROM t5 GROUP BY 1) b USING (chain_code)
WHERE chain_code NOT IN ('noChainCodeFound', 'NoCCFound')
