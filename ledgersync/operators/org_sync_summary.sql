SELECT o.org_code, CASE coalesce(b.sync_status, 0) WHEN 0 THEN '未同步' WHEN 1 THEN '已同步' WHEN 2 THEN '同步失败' WHEN 3 THEN '已排除'
  ELSE CAST(b.sync_status AS VARCHAR) END AS sync_status_label,
  count(*) AS n_lines, sum(b.credit) AS total_credit
FROM (SELECT DISTINCT txn_id, org_id, sync_status, credit FROM bank_txn) b LEFT JOIN org o ON o.org_id = b.org_id
GROUP BY 1, 2
