-- Response time statistics per search key, lower median.
SELECT search_key, count(*) AS n, min(elapsed_ms) AS min_ms, max(elapsed_ms) AS max_ms, avg(elapsed_ms) AS mean_ms,
       quantile_disc(elapsed_ms, 0.5) AS median_ms
FROM feed_responses WHERE elapsed_ms IS NOT NULL GROUP BY search_key
