WITH line AS (
  SELECT DISTINCT txn_id, serial_no, org_id, upper(currency) AS currency, credit, DATE '2026-10-01' - txn_ts::DATE AS age,
    coalesce(regexp_matches(serial_no, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) AS named
  FROM bank_txn WHERE doc_status = 'C' AND credit > 0
), flagged AS (
  SELECT *, named AND EXISTS (SELECT 1 FROM claim_line c WHERE c.serial_no = line.serial_no) AS claimed,
    named AND EXISTS (SELECT 1 FROM claim_line c JOIN receipt_source r ON r.src_id = c.claim_id AND r.src_type = 'CLAIM'
                      WHERE c.serial_no = line.serial_no) AS applied
  FROM line
)
SELECT (SELECT min(org_code) FROM org WHERE org.org_id = flagged.org_id) AS org_code, currency,
  CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '91+' END AS bucket,
  count(*) AS n_lines, sum(credit) AS total_credit, coalesce(sum(credit) FILTER (claimed), 0) AS claimed_credit
FROM flagged WHERE NOT applied GROUP BY ALL
