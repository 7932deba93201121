-- Distinct records, requests and keys per hour of fetch time.
SELECT date_trunc('hour', fetched_at) AS window_start, count(DISTINCT (source_seq, source_pos)) AS n_records,
       count(DISTINCT source_seq) AS n_requests, count(DISTINCT search_key) AS n_keys
FROM recipe_feed GROUP BY 1
