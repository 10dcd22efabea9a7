SELECT 'org' AS source, '' AS kind, org_id AS id FROM org WHERE doc_status = 'C' AND forbid_status = 'A'
UNION ALL
SELECT 'memo_filter' AS source, '' AS kind, filter_id AS id FROM memo_filter WHERE doc_status = 'C' AND forbid_status = 'A'
UNION ALL
SELECT 'account_master' AS source, kind, id FROM account_master WHERE doc_status = 'C' AND forbid_status = 'A'
