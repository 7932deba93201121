-- Per ingredient: distinct drinks using it and how many carry each folded alcohol label.
WITH pairs AS (SELECT DISTINCT drink_id, ingredient_id FROM stored_measurements WHERE ingredient_id IS NOT NULL),
labelled AS (SELECT p.drink_id, p.ingredient_id, lower(regexp_replace(regexp_replace(d.is_alcoholic, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS label
             FROM pairs p JOIN stored_drinks d ON d.drink_id = p.drink_id)
SELECT i.ingredient_id, i.ingredient_name, count(*) AS n_drinks,
       count(*) FILTER (WHERE label = 'alcoholic') AS n_alcoholic,
       count(*) FILTER (WHERE label = 'non alcoholic') AS n_non_alcoholic,
       count(*) FILTER (WHERE label = 'alcoholic') / count(*) AS alcoholic_share
FROM labelled l JOIN stored_ingredients i ON i.ingredient_id = l.ingredient_id
GROUP BY i.ingredient_id, i.ingredient_name
