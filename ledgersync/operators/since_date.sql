SELECT DISTINCT txn_id, txn_ts FROM bank_txn WHERE txn_ts >= TIMESTAMP '2026-03-01 00:00:00'
