SELECT serial_no, count(*) AS n_lines, min(txn_id) AS min_txn_id, max(txn_id) AS max_txn_id, sum(credit) AS total_credit
FROM (SELECT DISTINCT txn_id, serial_no, credit FROM bank_txn WHERE NOT (serial_no IS NULL OR regexp_replace(serial_no, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '')) t
GROUP BY serial_no HAVING count(*) >= 2
