-- Names held by two or more drink ids.
SELECT drink_name, count(*) AS n_ids, list_sort(list(drink_id)) AS drink_ids
FROM stored_drinks WHERE drink_name IS NOT NULL GROUP BY drink_name HAVING count(*) >= 2
