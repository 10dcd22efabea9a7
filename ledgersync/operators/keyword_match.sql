WITH lines AS (SELECT DISTINCT txn_id, memo FROM bank_txn),
lit AS (SELECT DISTINCT regexp_replace(content, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS keyword FROM memo_filter
  WHERE doc_status = 'C' AND forbid_status = 'A' AND content IS NOT NULL AND regexp_replace(content, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> ''),
pat AS (SELECT content FROM memo_filter WHERE doc_status = 'C' AND forbid_status = 'A' AND content IS NOT NULL),
flags AS (
  SELECT l.txn_id,
    EXISTS (SELECT 1 FROM lit WHERE contains(coalesce(l.memo, ''), lit.keyword)) AS hit_literal,
    l.memo IS NOT NULL AND EXISTS (SELECT 1 FROM pat WHERE pat.content <> '' AND (CASE WHEN strpos(pat.content, '[') > 0 THEN regexp_matches(l.memo, '(?s)' || array_to_string(list_transform(regexp_extract_all(pat.content, '(?s)\[[^\]]+\]|.'), lambda t: CASE WHEN t = '%' THEN '.*' WHEN t = '_' THEN '.' WHEN starts_with(t, '[') AND length(t) > 2 AND t <> '[^]' THEN '[' || CASE WHEN substr(t, 2, 1) = '^' AND length(t) > 3 THEN '^' || regexp_replace(substr(t, 3, length(t) - 3), '([^\p{L}\p{N}-])', '\\\1', 'g') ELSE regexp_replace(substr(t, 2, length(t) - 2), '([^\p{L}\p{N}-])', '\\\1', 'g') END || ']' ELSE regexp_escape(t) END), '')) ELSE l.memo LIKE '%' || pat.content || '%' END)) AS hit_v2,
    l.memo IS NOT NULL AND EXISTS (SELECT 1 FROM pat WHERE (CASE WHEN strpos(pat.content, '[') > 0 THEN regexp_matches(l.memo, '(?s)' || array_to_string(list_transform(regexp_extract_all(pat.content, '(?s)\[[^\]]+\]|.'), lambda t: CASE WHEN t = '%' THEN '.*' WHEN t = '_' THEN '.' WHEN starts_with(t, '[') AND length(t) > 2 AND t <> '[^]' THEN '[' || CASE WHEN substr(t, 2, 1) = '^' AND length(t) > 3 THEN '^' || regexp_replace(substr(t, 3, length(t) - 3), '([^\p{L}\p{N}-])', '\\\1', 'g') ELSE regexp_replace(substr(t, 2, length(t) - 2), '([^\p{L}\p{N}-])', '\\\1', 'g') END || ']' ELSE regexp_escape(t) END), '')) ELSE l.memo LIKE '%' || pat.content || '%' END)) AS hit_v6
  FROM lines l)
SELECT txn_id, 'literal' AS mode, hit_literal AS keyword_hit FROM flags
UNION ALL SELECT txn_id, 'like_v2' AS mode, hit_v2 AS keyword_hit FROM flags
UNION ALL SELECT txn_id, 'like_v6' AS mode, hit_v6 AS keyword_hit FROM flags
