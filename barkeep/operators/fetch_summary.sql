-- Requests, outcomes, records and retries per search key.
WITH screened AS (
  SELECT *, CASE
    WHEN status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
         AND json_type(body, '$.drinks') = 'ARRAY' AND json_array_length(body, '$.drinks') > 0 THEN 'ok'
    WHEN status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
         AND (json_type(body, '$.drinks') = 'NULL' OR (json_type(body, '$.drinks') = 'ARRAY' AND json_array_length(body, '$.drinks') = 0)) THEN 'empty'
    ELSE 'failed' END AS verdict
  FROM feed_responses)
SELECT search_key, count(*) AS n_requests, count(*) FILTER (WHERE verdict = 'ok') AS n_ok,
       count(*) FILTER (WHERE verdict = 'empty') AS n_empty, count(*) FILTER (WHERE verdict = 'failed') AS n_failed,
       coalesce(sum(CASE WHEN verdict = 'ok' THEN json_array_length(body, '$.drinks') END), 0) AS n_records,
       max(attempt) AS max_attempt, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM screened GROUP BY search_key
