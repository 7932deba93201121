-- Drinks with the most non-null measurement lines, ties kept.
WITH c AS (
  SELECT d.drink_id, d.drink_name, count(m.measurement) AS n
  FROM stored_drinks d LEFT JOIN stored_measurements m ON d.drink_id = m.drink_id
  GROUP BY d.drink_id, d.drink_name)
SELECT drink_id, drink_name, n FROM c WHERE n = (SELECT max(n) FROM c)
