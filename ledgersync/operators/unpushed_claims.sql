SELECT claim_id, bill_no FROM claim c
WHERE NOT EXISTS (SELECT 1 FROM receipt_source r WHERE r.src_type = 'CLAIM' AND r.src_id = c.claim_id)
