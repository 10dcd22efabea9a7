SELECT txn_id, reason FROM (
  SELECT b.txn_id,
    CASE WHEN b.org_id IS NULL THEN 'no_org'
         WHEN NOT EXISTS (SELECT 1 FROM org o WHERE o.org_id = b.org_id) THEN 'unknown_org'
         WHEN b.credit IS NULL THEN 'no_amount'
         WHEN b.credit < 0 THEN 'negative_credit'
         WHEN b.credit > 0 AND b.debit > 0 THEN 'credit_and_debit'
         WHEN (b.serial_no IS NULL OR regexp_replace(b.serial_no, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '') THEN 'no_serial' END AS reason
  FROM (SELECT DISTINCT txn_id, org_id, credit, debit, serial_no FROM bank_txn) b) t
WHERE reason IS NOT NULL
