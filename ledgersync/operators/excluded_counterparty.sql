SELECT DISTINCT txn_id, cp_name, lower(coalesce(cp_name, '')) = lower('Quillmere Pharma Holdings') AS is_excluded
FROM bank_txn
