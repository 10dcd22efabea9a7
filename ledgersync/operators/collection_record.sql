-- uses: route_bank_txns
WITH b AS (SELECT DISTINCT txn_id, txn_ts, posting_date, memo, cp_name, cp_account, cp_bank, account_no, account_name,
                  currency, serial_no, credit, debit, org_id, payer FROM bank_txn)
SELECT b.txn_id,
  coalesce(o.org_name, '') AS frzt, coalesce(b.account_no, '') AS zh, coalesce(b.account_name, '') AS zhmc,
  coalesce(strftime(b.txn_ts, '%Y-%m-%d %H:%M:%S'), '') AS jysj,
  coalesce(CAST(b.debit AS VARCHAR), '') AS jffsezq, coalesce(CAST(b.credit AS VARCHAR), '') AS dffsesr,
  coalesce(b.currency, '') AS bz, coalesce(b.cp_name, '') AS dfhm, coalesce(b.cp_account, '') AS dfzh,
  coalesce(b.cp_bank, '') AS dfkhjg, coalesce(strftime(b.posting_date, '%Y-%m-%d'), '') AS jzrq,
  coalesce(b.memo, '') AS zy, coalesce(b.memo, '') AS remark, coalesce(b.serial_no, '') AS jylsh,
  '0' AS wrkje, '0' AS rkzt, '0' AS wwcwhdbs, '2026-10-01 08:00:00' AS wwcwhdsj,
  coalesce(b.payer.code, '') AS sybm, coalesce(b.payer.name, '') AS symc, '' AS zh01, '' AS zhmc02,
  CASE o.org_code WHEN '108' THEN '1' WHEN '102' THEN '2' WHEN '104' THEN '3' ELSE '' END AS zhmc01,
  '0' AS khdasfcz
FROM route_bank_txns r JOIN b ON b.txn_id = r.txn_id LEFT JOIN org o ON o.org_id = b.org_id
WHERE r.route = 'send'
