-- uses: reconcile_batches, batch_members, first_claim_line
SELECT min(claim_id) AS first_claim_id, f.serial_no, bank_amount, count(*) AS n_claims, sum(c.claimed_amount) AS claimed_sum,
  CASE WHEN count(*) > count(c.claimed_amount) THEN 'invalid'
       WHEN abs(sum(c.claimed_amount) - bank_amount) <= 0.01 THEN 'complete'
       WHEN sum(c.claimed_amount) < bank_amount THEN 'short' ELSE 'over' END AS status
FROM (SELECT m.* FROM batch_members m
      JOIN reconcile_batches b USING (bank_amount, payer_id, org_id, account_id, settle_type_id)
      WHERE b.status IN ('over', 'invalid')) m
JOIN (SELECT claim_id, claimed_amount FROM claim) c USING (claim_id)
JOIN (SELECT claim_id, serial_no FROM first_claim_line) f USING (claim_id)
GROUP BY bank_amount, payer_id, org_id, account_id, settle_type_id, f.serial_no
