-- Share of stored drinks with non-blank preparation text per language.
WITH t AS (SELECT count(*) AS n_all,
   count(*) FILTER (WHERE NOT regexp_full_match(coalesce(instructions, ''), '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) AS en,
   count(*) FILTER (WHERE NOT regexp_full_match(coalesce(instructions_de, ''), '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) AS de,
   count(*) FILTER (WHERE NOT regexp_full_match(coalesce(instructions_es, ''), '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) AS es,
   count(*) FILTER (WHERE NOT regexp_full_match(coalesce(instructions_it, ''), '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) AS it
 FROM stored_drinks)
SELECT language, n_with_text, CASE WHEN n_all > 0 THEN n_with_text / n_all ELSE 0.0 END AS share
FROM (SELECT 'en' AS language, en AS n_with_text, n_all FROM t UNION ALL SELECT 'de', de, n_all FROM t
      UNION ALL SELECT 'es', es, n_all FROM t UNION ALL SELECT 'it', it, n_all FROM t)
