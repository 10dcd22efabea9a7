SELECT DISTINCT txn_id, bill_no, memo, cp_name, org_id, credit
FROM bank_txn
WHERE sync_status = 0 AND doc_status = 'C' AND credit > 0
