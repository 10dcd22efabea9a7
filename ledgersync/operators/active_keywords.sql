SELECT DISTINCT regexp_replace(content, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS keyword FROM memo_filter
  WHERE doc_status = 'C' AND forbid_status = 'A' AND content IS NOT NULL AND regexp_replace(content, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> ''
