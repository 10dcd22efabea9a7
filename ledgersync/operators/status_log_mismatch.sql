WITH ok AS (SELECT DISTINCT bill_no FROM (SELECT DISTINCT bill_no, response FROM sync_log WHERE channel = 'collection') t WHERE CASE WHEN NOT coalesce(json_valid(response), false) OR json_type(response) <> 'OBJECT' THEN false
       WHEN list_contains(json_keys(response), 'code') THEN coalesce(json_extract_string(response, '$.code') = '200'
            OR lower(json_extract_string(response, '$.code')) = 'success', false)
       WHEN list_contains(json_keys(response), 'status') THEN coalesce(json_extract_string(response, '$.status') = '1'
            OR lower(json_extract_string(response, '$.status')) = 'success', false)
       ELSE false END),
b AS (SELECT DISTINCT txn_id, bill_no, sync_status, legacy_status FROM bank_txn),
j AS (SELECT b.*, ok.bill_no IS NOT NULL AS has_success_log FROM b LEFT JOIN ok ON ok.bill_no = b.bill_no)
SELECT txn_id, sync_status, legacy_status, has_success_log, issue FROM (
  SELECT *, CASE WHEN sync_status = 1 AND NOT has_success_log THEN 'synced_without_success_log'
                 WHEN has_success_log AND coalesce(sync_status, 0) = 0 THEN 'success_log_not_synced'
                 WHEN legacy_status IS DISTINCT FROM (CASE WHEN sync_status = 3 THEN 2 ELSE sync_status END) THEN 'legacy_mismatch'
            END AS issue FROM j) t
WHERE issue IS NOT NULL
