SELECT src_id AS claim_id, count(*) AS n_links, count(DISTINCT receipt_id) AS n_receipts
FROM receipt_source WHERE src_type = 'CLAIM' GROUP BY src_id HAVING count(*) >= 2
