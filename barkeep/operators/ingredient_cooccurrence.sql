-- Drinks per unordered pair of different ingredient ids.
WITH l AS (SELECT DISTINCT m.drink_id, m.ingredient_id FROM stored_measurements m
           JOIN stored_drinks d ON d.drink_id = m.drink_id WHERE m.ingredient_id IS NOT NULL)
SELECT a.ingredient_id AS ingredient_a, b.ingredient_id AS ingredient_b, count(*) AS n_drinks
FROM l a JOIN l b ON a.drink_id = b.drink_id AND a.ingredient_id < b.ingredient_id
GROUP BY 1, 2
