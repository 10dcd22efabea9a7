WITH i AS (SELECT f.claim_id, f.settle_type_id, f.account_id, coalesce(a.code, '') AS account_code, coalesce(a.name_zh, '') AS account_name,
    coalesce(f.cp_account, '') AS cp_account, coalesce(f.cp_bank, '') AS cp_bank, coalesce(f.cp_name, '') AS cp_name
  FROM (SELECT claim_id, line_id, serial_no, account_id, settle_type_id, cp_account, cp_bank, cp_name
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY line_id) AS rn FROM claim_line) t WHERE rn = 1) f LEFT JOIN account_master a ON a.kind = 'account' AND a.id = f.account_id),
inner_acc AS (SELECT id, code, name_zh FROM account_master WHERE kind = 'inner_account' AND doc_status = 'C' AND forbid_status = 'A'),
best AS (SELECT i.claim_id, min(a.id) AS inner_id FROM i JOIN inner_acc a
           ON a.code = i.account_code OR a.name_zh = i.account_name OR a.id = i.account_id
         WHERE i.account_id > 0 GROUP BY i.claim_id)
SELECT i.claim_id, i.account_id,
  CASE WHEN i.account_id <= 0 THEN 0 ELSE best.inner_id END AS inner_id,
  CASE WHEN i.account_id > 0 AND best.inner_id IS NULL THEN 'no_inner_account' END AS error
FROM i LEFT JOIN best ON best.claim_id = i.claim_id
