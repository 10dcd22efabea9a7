SELECT claim_id,
  (SELECT max(link_id) FROM receipt_source) + row_number() OVER (ORDER BY claim_id) AS new_id
FROM (SELECT m.claim_id, b.first_claim_id AS receipt_key, m.claimed_amount AS line_amount, b.claimed_sum AS receipt_amount, 'CLAIM' AS src_type
  FROM (SELECT k.* FROM (SELECT c.*, f.account_id, f.settle_type_id, f.serial_no AS first_serial
  FROM claim c JOIN (SELECT claim_id, line_id, serial_no, account_id, settle_type_id, cp_account, cp_bank, cp_name
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY line_id) AS rn FROM claim_line) t WHERE rn = 1) f ON f.claim_id = c.claim_id
  WHERE c.bank_amount IS NOT NULL AND c.payer_id IS NOT NULL AND c.org_id IS NOT NULL
    AND f.account_id IS NOT NULL AND f.settle_type_id IS NOT NULL) k
  WHERE k.doc_status IN ('B', 'C')
    AND NOT EXISTS (SELECT 1 FROM receipt_source r WHERE r.src_type = 'CLAIM' AND r.src_id = k.claim_id)
    AND k.claim_id IN (SELECT DISTINCT cl.claim_id FROM claim_line cl
  WHERE NOT EXISTS (SELECT 1 FROM claim_line e JOIN bank_txn b ON b.serial_no = e.serial_no
                    WHERE e.claim_id = cl.claim_id AND b.txn_ts < TIMESTAMP '2026-06-15 00:00:00'))
    AND NOT (k.first_serial IS NULL OR regexp_replace(k.first_serial, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '')) m JOIN (SELECT bank_amount, payer_id, org_id, account_id, settle_type_id, count(*) AS n_claims,
    sum(claimed_amount) AS claimed_sum, min(claim_id) AS first_claim_id,
    CASE WHEN count(*) > count(claimed_amount) THEN 'invalid'
         WHEN abs(sum(claimed_amount) - bank_amount) <= 0.01 THEN 'complete'
         WHEN sum(claimed_amount) < bank_amount THEN 'short' ELSE 'over' END AS status
  FROM (SELECT k.* FROM (SELECT c.*, f.account_id, f.settle_type_id, f.serial_no AS first_serial
  FROM claim c JOIN (SELECT claim_id, line_id, serial_no, account_id, settle_type_id, cp_account, cp_bank, cp_name
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY line_id) AS rn FROM claim_line) t WHERE rn = 1) f ON f.claim_id = c.claim_id
  WHERE c.bank_amount IS NOT NULL AND c.payer_id IS NOT NULL AND c.org_id IS NOT NULL
    AND f.account_id IS NOT NULL AND f.settle_type_id IS NOT NULL) k
  WHERE k.doc_status IN ('B', 'C')
    AND NOT EXISTS (SELECT 1 FROM receipt_source r WHERE r.src_type = 'CLAIM' AND r.src_id = k.claim_id)
    AND k.claim_id IN (SELECT DISTINCT cl.claim_id FROM claim_line cl
  WHERE NOT EXISTS (SELECT 1 FROM claim_line e JOIN bank_txn b ON b.serial_no = e.serial_no
                    WHERE e.claim_id = cl.claim_id AND b.txn_ts < TIMESTAMP '2026-06-15 00:00:00'))
    AND NOT (k.first_serial IS NULL OR regexp_replace(k.first_serial, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '')) m GROUP BY bank_amount, payer_id, org_id, account_id, settle_type_id) b
    ON b.bank_amount = m.bank_amount AND b.payer_id = m.payer_id AND b.org_id = m.org_id
   AND b.account_id = m.account_id AND b.settle_type_id = m.settle_type_id
  WHERE b.status = 'complete') r
