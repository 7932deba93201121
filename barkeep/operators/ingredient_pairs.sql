-- Pairs of lines of one drink matching the first and the second pattern.
WITH l AS (
  SELECT d.drink_id, d.drink_name, m.measurement_id, i.ingredient_name
  FROM stored_drinks d
  JOIN stored_measurements m ON d.drink_id = m.drink_id
  JOIN stored_ingredients i ON m.ingredient_id = i.ingredient_id)
SELECT a.drink_id, a.drink_name, a.measurement_id AS a_measurement_id, a.ingredient_name AS a_ingredient,
       b.measurement_id AS b_measurement_id, b.ingredient_name AS b_ingredient
FROM l a JOIN l b ON a.drink_id = b.drink_id
WHERE a.ingredient_name ILIKE '%emon' AND b.ingredient_name ILIKE '%hisk%'
