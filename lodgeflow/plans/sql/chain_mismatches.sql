SELECT s.confirmation_number, e.chain_code AS event_chain, s.chain_code AS record_chain, count(*) AS pairs
FROM sells s JOIN events e ON s.confirmation_number = e.confirmation_number
WHERE s.chain_code IS NULL OR s.chain_code <> e.chain_code
GROUP BY 1, 2, 3
