SELECT log_id, bill_no, CASE WHEN NOT coalesce(json_valid(response), false) OR json_type(response) <> 'OBJECT' THEN false
       WHEN list_contains(json_keys(response), 'code') THEN coalesce(json_extract_string(response, '$.code') = '200'
            OR lower(json_extract_string(response, '$.code')) = 'success', false)
       WHEN list_contains(json_keys(response), 'status') THEN coalesce(json_extract_string(response, '$.status') = '1'
            OR lower(json_extract_string(response, '$.status')) = 'success', false)
       ELSE false END AS success
FROM (SELECT DISTINCT log_id, bill_no, response FROM sync_log WHERE channel = 'collection') t
