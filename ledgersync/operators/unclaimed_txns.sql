SELECT b.txn_id, b.serial_no,
  EXISTS (SELECT 1 FROM claim_line cl JOIN claim c ON c.claim_id = cl.claim_id
          WHERE c.doc_status = 'C' AND cl.serial_no = b.serial_no) AS is_claimed
FROM (SELECT DISTINCT txn_id, serial_no FROM bank_txn) b
