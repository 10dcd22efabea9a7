WITH lines AS (
  SELECT DISTINCT txn_id, memo FROM bank_txn
  WHERE doc_status = 'C' AND credit > 0 AND sync_status = 0 AND coalesce(cp_name, '') <> 'Quillmere Pharma Holdings' AND memo IS NOT NULL),
kw AS (SELECT filter_id, content FROM memo_filter WHERE doc_status = 'C' AND forbid_status = 'A' AND content IS NOT NULL)
SELECT kw.content AS keyword, count(*) AS n
FROM kw JOIN lines l ON (CASE WHEN strpos(kw.content, '[') > 0 THEN regexp_matches(l.memo, '(?s)' || array_to_string(list_transform(regexp_extract_all(kw.content, '(?s)\[[^\]]+\]|.'), lambda t: CASE WHEN t = '%' THEN '.*' WHEN t = '_' THEN '.' WHEN starts_with(t, '[') AND length(t) > 2 AND t <> '[^]' THEN '[' || CASE WHEN substr(t, 2, 1) = '^' AND length(t) > 3 THEN '^' || regexp_replace(substr(t, 3, length(t) - 3), '([^\p{L}\p{N}-])', '\\\1', 'g') ELSE regexp_replace(substr(t, 2, length(t) - 2), '([^\p{L}\p{N}-])', '\\\1', 'g') END || ']' ELSE regexp_escape(t) END), '')) ELSE l.memo LIKE '%' || kw.content || '%' END)
GROUP BY kw.content ORDER BY n DESC
