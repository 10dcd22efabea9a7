WITH f AS (SELECT claim_id, line_id, serial_no, account_id, settle_type_id, cp_account, cp_bank, cp_name
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY line_id) AS rn FROM claim_line) t WHERE rn = 1),
per AS (SELECT account_id, count(*) AS n_claims FROM f GROUP BY account_id)
SELECT p.account_id, p.n_claims, p.account_id <= 0 AS is_unset,
  (SELECT count(*) FROM account_master a WHERE a.kind = 'account' AND a.id = p.account_id) AS in_account,
  (SELECT count(*) FROM account_master a WHERE a.kind = 'cash_account' AND a.id = p.account_id) AS in_cash,
  (SELECT count(*) FROM account_master a WHERE a.kind = 'bank_link' AND (a.id = p.account_id OR a.linked_account_id = p.account_id)) AS in_bank_link,
  (SELECT count(*) FROM account_master a WHERE a.kind = 'entry_account' AND a.id = p.account_id) AS in_entry
FROM per p
