SELECT line_id, claim_id, serial_no FROM claim_line cl
WHERE NOT (cl.serial_no IS NULL OR regexp_replace(cl.serial_no, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '') AND NOT EXISTS (SELECT 1 FROM bank_txn b WHERE b.serial_no = cl.serial_no)
