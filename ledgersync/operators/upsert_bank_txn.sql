SELECT txn_id, bill_no, sync_status, modified_at FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY modified_at DESC) AS rn FROM bank_txn) t WHERE rn = 1
