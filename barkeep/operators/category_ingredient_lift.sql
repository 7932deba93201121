-- Lift of each ingredient within each folded category, for ingredients in at least 5 such drinks.
WITH pairs AS (SELECT DISTINCT drink_id, ingredient_id FROM stored_measurements WHERE ingredient_id IS NOT NULL),
cells AS (SELECT p.drink_id, p.ingredient_id, i.ingredient_name, lower(regexp_replace(regexp_replace(d.category, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS category
          FROM pairs p JOIN stored_drinks d ON d.drink_id = p.drink_id
          JOIN stored_ingredients i ON i.ingredient_id = p.ingredient_id),
named AS (SELECT * FROM cells WHERE category IS NOT NULL),
per_cell AS (SELECT category, ingredient_id, ingredient_name, count(*) AS n_drinks FROM named GROUP BY ALL),
per_ing AS (SELECT ingredient_id, count(*) AS n_ingredient_drinks FROM named GROUP BY ALL),
per_cat AS (SELECT category, count(DISTINCT drink_id) AS n_category_drinks FROM named GROUP BY ALL),
total AS (SELECT count(*) AS n_all FROM (SELECT DISTINCT drink_id, category FROM named))
SELECT c.category, c.ingredient_id, c.ingredient_name, c.n_drinks, k.n_category_drinks, g.n_ingredient_drinks,
       (c.n_drinks / k.n_category_drinks) / (g.n_ingredient_drinks / t.n_all) AS lift
FROM per_cell c JOIN per_ing g ON g.ingredient_id = c.ingredient_id
JOIN per_cat k ON k.category = c.category, total t
WHERE g.n_ingredient_drinks >= 5
