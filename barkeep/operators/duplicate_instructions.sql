-- Drinks whose folded English instructions are shared.
WITH f AS (SELECT drink_id, lower(regexp_replace(regexp_replace(instructions, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS t
           FROM stored_drinks),
g AS (SELECT t, min(drink_id) AS group_id, count(*) AS group_size FROM f WHERE t IS NOT NULL AND t <> '' GROUP BY t HAVING count(*) >= 2)
SELECT f.drink_id, g.group_id, g.group_size FROM f JOIN g ON f.t = g.t
