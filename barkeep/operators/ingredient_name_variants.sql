-- Dictionary names that fold to the same name.
WITH n AS (SELECT ingredient_id, ingredient_name,
   lower(regexp_replace(regexp_replace(ingredient_name, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS normal_name
   FROM stored_ingredients)
SELECT normal_name, count(*) AS n_variants, list(ingredient_id ORDER BY ingredient_id) AS ingredient_ids,
       list(ingredient_name ORDER BY ingredient_id) AS names
FROM n GROUP BY normal_name HAVING count(*) >= 2
