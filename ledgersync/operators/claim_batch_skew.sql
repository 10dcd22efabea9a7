-- uses: reconcile_batches
WITH k AS (SELECT c.*, f.account_id, f.settle_type_id, f.serial_no AS first_serial
  FROM claim c JOIN (SELECT claim_id, line_id, serial_no, account_id, settle_type_id, cp_account, cp_bank, cp_name
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY line_id) AS rn FROM claim_line) t WHERE rn = 1) f ON f.claim_id = c.claim_id
  WHERE c.bank_amount IS NOT NULL AND c.payer_id IS NOT NULL AND c.org_id IS NOT NULL
    AND f.account_id IS NOT NULL AND f.settle_type_id IS NOT NULL),
per AS (SELECT bank_amount, payer_id, org_id, account_id, settle_type_id, count(*) AS n_claims,
               sum(claimed_amount) AS claimed_total FROM k GROUP BY ALL)
SELECT p.bank_amount, p.payer_id, p.org_id, p.account_id, p.settle_type_id, p.n_claims,
  CAST(p.n_claims AS DOUBLE) / (SELECT sum(n_claims) FROM per) AS share, p.claimed_total,
  coalesce(r.n_claims, 0) AS n_pooled, r.status
FROM per p LEFT JOIN reconcile_batches r
  ON r.bank_amount = p.bank_amount AND r.payer_id = p.payer_id AND r.org_id = p.org_id
 AND r.account_id = p.account_id AND r.settle_type_id = p.settle_type_id
WHERE p.n_claims >= 2
