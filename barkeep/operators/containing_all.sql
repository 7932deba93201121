-- Distinct names of drinks with a line matching each of two patterns.
SELECT DISTINCT d.drink_name
FROM stored_drinks d
WHERE d.drink_id IN (
    SELECT m.drink_id FROM stored_measurements m JOIN stored_ingredients i ON i.ingredient_id = m.ingredient_id
    WHERE i.ingredient_name ILIKE '%emon')
  AND d.drink_id IN (
    SELECT m.drink_id FROM stored_measurements m JOIN stored_ingredients i ON i.ingredient_id = m.ingredient_id
    WHERE i.ingredient_name ILIKE '%hisk%')
