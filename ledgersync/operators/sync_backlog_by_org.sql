SELECT o.org_code, CAST(date_trunc('week', b.txn_ts) AS DATE) AS week,
  count(*) FILTER (WHERE coalesce(b.sync_status, 0) = 0) AS n_pending,
  count(*) FILTER (WHERE coalesce(b.sync_status, 0) = 1) AS n_synced,
  count(*) FILTER (WHERE coalesce(b.sync_status, 0) = 2) AS n_failed,
  count(*) FILTER (WHERE coalesce(b.sync_status, 0) = 3) AS n_excluded,
  sum(CASE WHEN coalesce(b.sync_status, 0) = 0 AND b.credit > 0 THEN b.credit END) AS pending_credit
FROM (SELECT DISTINCT txn_id, org_id, txn_ts, sync_status, credit FROM bank_txn) b
JOIN org o ON o.org_id = b.org_id AND o.org_code IN ('102', '104', '108') AND o.doc_status = 'C' AND o.forbid_status = 'A'
GROUP BY 1, 2
