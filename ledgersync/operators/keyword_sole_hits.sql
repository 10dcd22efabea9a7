-- uses: route_bank_txns
WITH kw AS (SELECT DISTINCT regexp_replace(content, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS keyword FROM memo_filter
  WHERE doc_status = 'C' AND forbid_status = 'A' AND content IS NOT NULL AND regexp_replace(content, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> ''),
s AS (SELECT DISTINCT b.txn_id, b.memo FROM route_bank_txns r JOIN bank_txn b ON b.txn_id = r.txn_id WHERE r.route = 'send'),
p AS (SELECT s.txn_id, kw.keyword FROM s JOIN kw ON contains(coalesce(s.memo, ''), kw.keyword)),
k AS (SELECT txn_id, count(*) AS n FROM p GROUP BY txn_id)
SELECT kw.keyword,
  (SELECT count(*) FROM p WHERE p.keyword = kw.keyword) AS n_hits,
  (SELECT count(*) FROM p JOIN k ON k.txn_id = p.txn_id WHERE p.keyword = kw.keyword AND k.n = 1) AS n_sole
FROM kw
