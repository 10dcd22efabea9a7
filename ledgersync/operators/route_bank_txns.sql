WITH kw AS (SELECT DISTINCT regexp_replace(content, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS keyword FROM memo_filter
  WHERE doc_status = 'C' AND forbid_status = 'A' AND content IS NOT NULL AND regexp_replace(content, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> ''),
cand AS (SELECT DISTINCT b.txn_id, b.bill_no, b.memo, b.cp_name, b.org_id, b.credit, b.serial_no
  FROM bank_txn b
  WHERE b.sync_status = 0 AND b.doc_status = 'C' AND b.credit > 0
    AND EXISTS (SELECT 1 FROM org o WHERE o.org_id = b.org_id AND o.org_code IN ('102', '104', '108') AND o.doc_status = 'C' AND o.forbid_status = 'A')
    AND NOT EXISTS (SELECT 1 FROM claim_line cl JOIN claim c ON c.claim_id = cl.claim_id
                    WHERE c.doc_status = 'C' AND cl.serial_no = b.serial_no))
SELECT c.txn_id, c.bill_no,
  CASE WHEN lower(coalesce(c.cp_name, '')) = lower('Quillmere Pharma Holdings') THEN 'exclude'
       WHEN EXISTS (SELECT 1 FROM kw WHERE contains(coalesce(c.memo, ''), kw.keyword)) THEN 'send'
       ELSE 'hold' END AS route
FROM cand c
WHERE EXISTS (SELECT 1 FROM kw)
