SELECT claim_id, line_id, serial_no, account_id, settle_type_id, cp_account, cp_bank, cp_name
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY line_id) AS rn FROM claim_line) t WHERE rn = 1
