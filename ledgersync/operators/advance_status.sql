SELECT claim_id,
  CASE WHEN doc_status = 'C' THEN '' WHEN doc_status = 'B' THEN 'audit' ELSE 'submit,audit' END AS steps,
  'C' AS new_status, CAST(NULL AS VARCHAR) AS error
FROM claim
