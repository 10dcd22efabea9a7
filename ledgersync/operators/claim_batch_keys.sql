SELECT bank_amount, payer_id, org_id, account_id, settle_type_id, count(*) AS n_claims
FROM (SELECT c.*, f.account_id, f.settle_type_id, f.serial_no AS first_serial
  FROM claim c JOIN (SELECT claim_id, line_id, serial_no, account_id, settle_type_id, cp_account, cp_bank, cp_name
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY line_id) AS rn FROM claim_line) t WHERE rn = 1) f ON f.claim_id = c.claim_id
  WHERE c.bank_amount IS NOT NULL AND c.payer_id IS NOT NULL AND c.org_id IS NOT NULL
    AND f.account_id IS NOT NULL AND f.settle_type_id IS NOT NULL) k GROUP BY ALL
