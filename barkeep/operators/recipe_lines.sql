-- Every stored line with its drink and ingredient names; orphans drop out.
SELECT m.measurement_id, d.drink_id, d.drink_name, i.ingredient_name, m.measurement, m.original_measurement
FROM stored_measurements m
JOIN stored_drinks d ON d.drink_id = m.drink_id
JOIN stored_ingredients i ON i.ingredient_id = m.ingredient_id
