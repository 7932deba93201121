-- Drinks by month of last modification.
SELECT CAST(date_trunc('month', date_modified) AS DATE) AS month, count(*) AS n_drinks
FROM stored_drinks WHERE date_modified IS NOT NULL GROUP BY 1
