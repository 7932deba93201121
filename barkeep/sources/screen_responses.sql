-- Verdict per raw response: ok (non-empty drinks array), empty (null or empty array) or failed.
SELECT request_id, search_key, verdict, CAST(CASE WHEN verdict = 'ok' THEN json_array_length(body, '$.drinks') ELSE 0 END AS INTEGER) AS n_records
FROM (
  SELECT *, CASE
    WHEN status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
         AND json_type(body, '$.drinks') = 'ARRAY' AND json_array_length(body, '$.drinks') > 0 THEN 'ok'
    WHEN status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
         AND (json_type(body, '$.drinks') = 'NULL' OR (json_type(body, '$.drinks') = 'ARRAY' AND json_array_length(body, '$.drinks') = 0)) THEN 'empty'
    ELSE 'failed' END AS verdict
  FROM feed_responses)
