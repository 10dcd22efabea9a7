WITH i AS (SELECT f.claim_id, f.settle_type_id, f.account_id, coalesce(a.code, '') AS account_code, coalesce(a.name_zh, '') AS account_name,
    coalesce(f.cp_account, '') AS cp_account, coalesce(f.cp_bank, '') AS cp_bank, coalesce(f.cp_name, '') AS cp_name
  FROM (SELECT claim_id, line_id, serial_no, account_id, settle_type_id, cp_account, cp_bank, cp_name
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY line_id) AS rn FROM claim_line) t WHERE rn = 1) f LEFT JOIN account_master a ON a.kind = 'account' AND a.id = f.account_id),
n AS (SELECT d.detail_id, d.claim_id,
    CASE WHEN i.claim_id IS NOT NULL AND i.settle_type_id > 0 THEN i.settle_type_id ELSE d.settle_type_id END AS settle_type_id,
    CASE WHEN i.claim_id IS NOT NULL THEN i.account_id ELSE d.account_id END AS account_id,
    CASE WHEN i.claim_id IS NOT NULL THEN i.cp_account ELSE d.cp_account END AS cp_account,
    CASE WHEN i.claim_id IS NOT NULL THEN i.cp_bank ELSE d.cp_bank END AS cp_bank,
    CASE WHEN i.claim_id IS NOT NULL THEN i.cp_name ELSE d.cp_name END AS cp_name,
    d.settle_type_id AS o1, d.account_id AS o2, d.cp_account AS o3, d.cp_bank AS o4, d.cp_name AS o5
  FROM claim_detail d LEFT JOIN i ON i.claim_id = d.claim_id)
SELECT detail_id, claim_id, settle_type_id, account_id, cp_account, cp_bank, cp_name,
  coalesce(CAST(settle_type_id AS VARCHAR), '') <> coalesce(CAST(o1 AS VARCHAR), '')
  OR coalesce(CAST(account_id AS VARCHAR), '') <> coalesce(CAST(o2 AS VARCHAR), '')
  OR coalesce(cp_account, '') <> coalesce(o3, '') OR coalesce(cp_bank, '') <> coalesce(o4, '')
  OR coalesce(cp_name, '') <> coalesce(o5, '') AS changed
FROM n
