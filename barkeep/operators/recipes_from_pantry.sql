-- Drinks made only from the default pantry.
WITH n AS (SELECT ingredient_id,
   lower(regexp_replace(regexp_replace(ingredient_name, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS norm
   FROM stored_ingredients),
l AS (SELECT d.drink_id, d.drink_name, n.norm,
        coalesce(n.norm IN ('lemon', 'lemon juice', 'sugar', 'sugar syrup', 'ice', 'soda water', 'gin', 'vodka',
                            'lime juice', 'mint', 'tonic water', 'whisky'), false) AS ok
      FROM stored_measurements m JOIN stored_drinks d ON d.drink_id = m.drink_id
      LEFT JOIN n ON n.ingredient_id = m.ingredient_id)
SELECT drink_id, any_value(drink_name) AS drink_name, count(DISTINCT norm) AS n_distinct
FROM l GROUP BY drink_id HAVING bool_and(ok)
