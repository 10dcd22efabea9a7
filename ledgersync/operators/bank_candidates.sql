SELECT txn_id, bill_no, memo, cp_name, org_id, credit FROM (SELECT DISTINCT b.txn_id, b.bill_no, b.memo, b.cp_name, b.org_id, b.credit, b.serial_no
  FROM bank_txn b
  WHERE b.sync_status = 0 AND b.doc_status = 'C' AND b.credit > 0
    AND EXISTS (SELECT 1 FROM org o WHERE o.org_id = b.org_id AND o.org_code IN ('102', '104', '108') AND o.doc_status = 'C' AND o.forbid_status = 'A')
    AND NOT EXISTS (SELECT 1 FROM claim_line cl JOIN claim c ON c.claim_id = cl.claim_id
                    WHERE c.doc_status = 'C' AND cl.serial_no = b.serial_no)) c
