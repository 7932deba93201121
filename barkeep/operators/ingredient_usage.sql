-- Drinks and lines per ingredient over lines of known drinks.
SELECT m.ingredient_id, any_value(i.ingredient_name) AS ingredient_name, count(DISTINCT m.drink_id) AS n_drinks, count(*) AS n_lines
FROM stored_measurements m JOIN stored_drinks d ON d.drink_id = m.drink_id
LEFT JOIN stored_ingredients i ON i.ingredient_id = m.ingredient_id
GROUP BY m.ingredient_id
