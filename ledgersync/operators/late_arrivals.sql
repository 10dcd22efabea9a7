SELECT strftime(txn_ts, '%Y-%m') AS month, count(*) AS n_lines,
  count(*) FILTER (WHERE modified_at - txn_ts > INTERVAL 7 DAY) AS n_late,
  CAST(floor(max(epoch_us(modified_at) - epoch_us(txn_ts)) / 86400000000.0) AS BIGINT) AS max_delay_days
FROM (SELECT DISTINCT txn_id, txn_ts, modified_at FROM bank_txn) t GROUP BY 1
