SELECT DISTINCT txn_id,
  CASE doc_status WHEN 'A' THEN '暂存' WHEN 'B' THEN '审核中' WHEN 'C' THEN '已审核' WHEN 'D' THEN '重新审核' ELSE doc_status END AS doc_status_label,
  sync_status AS sync_status_raw,
  CASE coalesce(sync_status, 0) WHEN 0 THEN '未同步' WHEN 1 THEN '已同步' WHEN 2 THEN '同步失败' WHEN 3 THEN '已排除'
  ELSE CAST(sync_status AS VARCHAR) END AS sync_status_label,
  CASE WHEN coalesce(sync_status, 0) = 1 THEN 1 ELSE 0 END AS is_synced
FROM bank_txn
