-- Expected keys with no usable or empty answer.
WITH screened AS (
  SELECT *, CASE
    WHEN status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
         AND json_type(body, '$.drinks') = 'ARRAY' AND json_array_length(body, '$.drinks') > 0 THEN 'ok'
    WHEN status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
         AND (json_type(body, '$.drinks') = 'NULL' OR (json_type(body, '$.drinks') = 'ARRAY' AND json_array_length(body, '$.drinks') = 0)) THEN 'empty'
    ELSE 'failed' END AS verdict
  FROM feed_responses),
k AS (SELECT unnest(['a','b','c','d','e','f','g','h','i','j','k','l','m','n','o','p','q','r','s','t','u','v','w','x','y','z','1']) AS search_key)
SELECT k.search_key, count(s.request_id) AS n_requests
FROM k LEFT JOIN screened s ON s.search_key = k.search_key
GROUP BY k.search_key
HAVING coalesce(bool_or(s.verdict IN ('ok', 'empty')), false) = false
