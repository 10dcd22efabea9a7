WITH q AS (SELECT kind, bill_id, process_id, sync_status FROM pay_bill
  WHERE (sync_status IS NULL OR sync_status IN (0, 2)) AND ((kind = 'payment' AND len(list_filter(bank_lines, lambda l: l.bank_status = 'F')) > 0)
     OR (kind = 'refund' AND len(list_filter(bank_lines, lambda l: l.bank_status IN ('F', 'C'))) > 0))),
a AS (SELECT DISTINCT log_id, bill_no, created_at FROM sync_log WHERE channel = 'workflow')
SELECT q.kind, q.bill_id, q.process_id, count(a.log_id) AS n_attempts, max(a.created_at) AS last_attempt_at
FROM q LEFT JOIN a ON a.bill_no = q.process_id
WHERE q.sync_status = 2 AND NOT (q.process_id IS NULL OR regexp_replace(q.process_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '')
GROUP BY q.kind, q.bill_id, q.process_id
