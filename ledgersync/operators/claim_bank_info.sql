SELECT f.claim_id, f.settle_type_id, f.account_id, coalesce(a.code, '') AS account_code, coalesce(a.name_zh, '') AS account_name,
    coalesce(f.cp_account, '') AS cp_account, coalesce(f.cp_bank, '') AS cp_bank, coalesce(f.cp_name, '') AS cp_name
  FROM (SELECT claim_id, line_id, serial_no, account_id, settle_type_id, cp_account, cp_bank, cp_name
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY line_id) AS rn FROM claim_line) t WHERE rn = 1) f LEFT JOIN account_master a ON a.kind = 'account' AND a.id = f.account_id
