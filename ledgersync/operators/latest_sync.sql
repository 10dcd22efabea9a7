SELECT b.txn_id, b.bill_no,
  (SELECT max(l.synced_at) FROM sync_log l WHERE l.bill_no = b.bill_no) AS last_synced_at
FROM (SELECT DISTINCT txn_id, bill_no FROM bank_txn) b
