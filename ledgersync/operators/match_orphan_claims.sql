WITH line AS (
  SELECT DISTINCT txn_id, txn_ts, serial_no, credit, payer.id AS payer_id, org_id FROM bank_txn
), orphan AS (
  SELECT DISTINCT claim_id, bank_amount, payer_id, org_id, created_at FROM claim
  WHERE claim_id NOT IN (SELECT src_id FROM receipt_source WHERE src_type = 'CLAIM' AND src_id IS NOT NULL)
    AND claim_id NOT IN (
      SELECT claim_id FROM claim_line WHERE claim_id IS NOT NULL AND regexp_matches(serial_no, '[^\t\n\x0B\f\r\x{85}\p{Z}]')
        AND serial_no IN (SELECT serial_no FROM line WHERE serial_no IS NOT NULL))
)
SELECT claim_id, count(txn_id) AS n_candidates,
  first(txn_id ORDER BY txn_ts DESC, txn_id) AS txn_id, first(line.serial_no ORDER BY txn_ts DESC, txn_id) AS serial_no
FROM orphan LEFT JOIN line
  ON credit = bank_amount AND line.payer_id = orphan.payer_id AND line.org_id = orphan.org_id AND txn_ts <= created_at
GROUP BY claim_id
