SELECT kind, id, code, pos FROM (
  SELECT kind, id, code, CAST(row_number() OVER (PARTITION BY kind ORDER BY id) AS INTEGER) AS pos
  FROM account_master WHERE (kind = 'inner_account' AND forbid_status = 'A') OR kind = 'cash_account') t
WHERE pos <= 5
