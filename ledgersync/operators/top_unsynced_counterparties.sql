SELECT cp_name, n_lines, total_credit, CAST(row_number() OVER (ORDER BY total_credit DESC, cp_name) AS INTEGER) AS rank
FROM (SELECT cp_name, count(*) AS n_lines, sum(credit) AS total_credit
      FROM (SELECT DISTINCT txn_id, cp_name, credit FROM bank_txn
            WHERE coalesce(sync_status, 0) = 0 AND credit > 0 AND cp_name IS NOT NULL) t GROUP BY cp_name) g
ORDER BY total_credit DESC, cp_name LIMIT 20
