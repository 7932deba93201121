-- Names whose matching lines use exactly two distinct ingredient names.
SELECT d.drink_name
FROM stored_drinks d
JOIN stored_measurements m ON d.drink_id = m.drink_id
JOIN stored_ingredients i ON m.ingredient_id = i.ingredient_id
WHERE i.ingredient_name ILIKE '%emon' OR i.ingredient_name ILIKE '%hisk%'
GROUP BY d.drink_name
HAVING count(DISTINCT i.ingredient_name) = 2
