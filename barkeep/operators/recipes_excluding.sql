-- Drinks with lines but none matching vodka.
SELECT d.drink_id, any_value(d.drink_name) AS drink_name, count(*) AS n_lines
FROM stored_drinks d JOIN stored_measurements m ON d.drink_id = m.drink_id
JOIN stored_ingredients i ON i.ingredient_id = m.ingredient_id
GROUP BY d.drink_id
HAVING NOT bool_or(i.ingredient_name ILIKE '%vodka%')
