SELECT DISTINCT cl.claim_id FROM claim_line cl
  WHERE NOT EXISTS (SELECT 1 FROM claim_line e JOIN bank_txn b ON b.serial_no = e.serial_no
                    WHERE e.claim_id = cl.claim_id AND b.txn_ts < TIMESTAMP '2026-06-15 00:00:00')
