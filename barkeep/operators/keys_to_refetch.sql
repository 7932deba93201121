-- Keys whose latest request failed.
WITH screened AS (
  SELECT *, CASE
    WHEN status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
         AND json_type(body, '$.drinks') = 'ARRAY' AND json_array_length(body, '$.drinks') > 0 THEN 'ok'
    WHEN status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
         AND (json_type(body, '$.drinks') = 'NULL' OR (json_type(body, '$.drinks') = 'ARRAY' AND json_array_length(body, '$.drinks') = 0)) THEN 'empty'
    ELSE 'failed' END AS verdict
  FROM feed_responses),
r AS (SELECT *, row_number() OVER (PARTITION BY search_key ORDER BY requested_at DESC, request_id DESC) AS rn,
             count(*) OVER (PARTITION BY search_key) AS attempts FROM screened)
SELECT search_key, request_id AS last_request_id, status AS last_status, attempts FROM r WHERE rn = 1 AND verdict = 'failed'
