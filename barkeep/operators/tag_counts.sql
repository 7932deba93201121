-- Drinks per trimmed non-empty tag.
SELECT tag, count(DISTINCT drink_id) AS n_drinks
FROM (SELECT drink_id, regexp_replace(unnest(string_split(tags, ',')), '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS tag
      FROM stored_drinks WHERE tags IS NOT NULL)
WHERE tag <> ''
GROUP BY tag
