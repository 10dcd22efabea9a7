-- uses: classify_collection_response, classify_workflow_response
WITH bank_done AS (
  SELECT bill_no, bool_or(success) AS ok FROM classify_collection_response GROUP BY bill_no
), bill_done AS (
  SELECT bill_no, bool_or(outcome = 'ok') AS ok FROM classify_workflow_response GROUP BY bill_no
), found AS (
  SELECT DISTINCT 'bank' AS kind, b.txn_id AS id, b.sync_status AS old_status, CASE WHEN d.ok THEN 1 ELSE 2 END AS new_status
  FROM bank_txn b JOIN bank_done d ON d.bill_no = b.bill_no
  UNION ALL
  SELECT DISTINCT p.kind, p.bill_id, p.sync_status, CASE WHEN d.ok THEN 1 ELSE 2 END
  FROM pay_bill p JOIN bill_done d ON d.bill_no = p.process_id
  WHERE NOT regexp_matches(p.process_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]*$')
)
SELECT * FROM found WHERE old_status IS DISTINCT FROM new_status AND old_status IS DISTINCT FROM 3
