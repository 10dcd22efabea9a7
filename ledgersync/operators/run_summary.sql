WITH r AS (SELECT DISTINCT log_id, channel, response, http_status, success FROM sync_log),
j AS (SELECT channel, CASE WHEN channel = 'collection' THEN CASE WHEN NOT coalesce(json_valid(response), false) OR json_type(response) <> 'OBJECT' THEN false
       WHEN list_contains(json_keys(response), 'code') THEN coalesce(json_extract_string(response, '$.code') = '200'
            OR lower(json_extract_string(response, '$.code')) = 'success', false)
       WHEN list_contains(json_keys(response), 'status') THEN coalesce(json_extract_string(response, '$.status') = '1'
            OR lower(json_extract_string(response, '$.status')) = 'success', false)
       ELSE false END
                           WHEN channel = 'workflow' THEN (CASE WHEN http_status IS NULL OR http_status < 200 OR http_status > 299 THEN 'http_error'
       WHEN NOT coalesce(json_valid(response), false) OR json_type(response) <> 'OBJECT' THEN 'bad_json'
       WHEN NOT list_contains(json_keys(response), 'code') THEN 'missing_code'
       WHEN coalesce(json_extract_string(response, '$.code') = '200', false) THEN 'ok'
       ELSE 'business_error' END) = 'ok'
                           ELSE coalesce(success, false) END AS ok FROM r)
SELECT channel, count(*) FILTER (WHERE ok) AS succeeded, count(*) FILTER (WHERE NOT ok) AS failed
FROM j GROUP BY channel
