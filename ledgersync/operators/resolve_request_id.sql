WITH request AS (
  SELECT DISTINCT pay_request_id, process_no, coalesce(regexp_matches(process_no, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) AS named
  FROM payment_request
)
SELECT pay_request_id AS doc_id, process_no,
  CASE WHEN named THEN coalesce((SELECT max(request_id) FROM workflow_request w WHERE w.process_no = request.process_no), 0) END AS request_id,
  CASE WHEN NOT named THEN 'empty_process_no' END AS error
FROM request
