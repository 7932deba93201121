-- Drinks per folded (category, glass) and their share of the folded category.
WITH f AS (SELECT lower(regexp_replace(category, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS category,
                  lower(regexp_replace(glass, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS glass FROM stored_drinks),
c AS (SELECT category, glass, count(*) AS n_drinks FROM f GROUP BY ALL)
SELECT category, glass, n_drinks, n_drinks / sum(n_drinks) OVER (PARTITION BY category) AS share FROM c
