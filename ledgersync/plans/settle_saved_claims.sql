-- uses: claims_to_receipts, first_claim_line
WITH saved_keys AS (
  SELECT DISTINCT c.bank_amount, c.payer_id, c.org_id, f.account_id, f.settle_type_id
  FROM claim c JOIN first_claim_line f USING (claim_id) WHERE c.doc_status IS DISTINCT FROM 'C'
), answers AS (
  SELECT claim_id, step, arg_max(is_success, operation_id) AS ok,
    arg_max(coalesce(results, []) || coalesce(validations, []), operation_id) AS texts
  FROM operation_message GROUP BY claim_id, step
), failed AS (
  SELECT claim_id, arg_min(step, list_position(['save', 'submit', 'audit'], step)) AS step,
    arg_min(texts, list_position(['save', 'submit', 'audit'], step)) AS texts
  FROM answers WHERE NOT ok GROUP BY claim_id
), usable AS (
  SELECT claim_id, step, list_filter(texts, lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^[\t\n\x0B\f\r\x{85}\p{Z}]*$')) AS texts
  FROM failed
)
SELECT r.first_claim_id, r.n_claims, r.amount, coalesce(u.step, '') AS failed_step,
  CASE u.step WHEN 'save' THEN NULL WHEN 'submit' THEN 'A' WHEN 'audit' THEN 'B' ELSE 'C' END AS receipt_status,
  CASE WHEN u.step IS NULL THEN NULL
       WHEN len(u.texts) = 0 THEN CASE u.step WHEN 'save' THEN '保存失败' WHEN 'submit' THEN '提交失败' ELSE '审核失败' END
       ELSE array_to_string(list_filter(u.texts, lambda x, i: list_position(u.texts, x) = i), '；') END AS error
FROM claims_to_receipts r JOIN saved_keys k USING (bank_amount, payer_id, org_id, account_id, settle_type_id)
LEFT JOIN usable u ON u.claim_id = r.first_claim_id
