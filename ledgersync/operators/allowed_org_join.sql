SELECT b.txn_id, b.org_id, o.org_code,
  coalesce(o.org_code IN ('102', '104', '108') AND o.doc_status = 'C' AND o.forbid_status = 'A', false) AS org_allowed
FROM (SELECT DISTINCT txn_id, org_id FROM bank_txn) b
LEFT JOIN org o ON o.org_id = b.org_id
