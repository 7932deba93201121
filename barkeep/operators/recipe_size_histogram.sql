-- Kept records by number of loaded slots.
WITH considered AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(idDrink, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+')
                 THEN TRY_CAST(regexp_replace(idDrink, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS drink_id
  FROM recipe_feed WHERE strInstructionsDE IS NOT NULL AND strInstructionsDE <> ''),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY drink_id ORDER BY fetched_at, source_seq, source_pos) AS rn
                 FROM considered WHERE drink_id IS NOT NULL) WHERE rn = 1)
SELECT CAST(coalesce(list_position([coalesce(strIngredient1, '') = '', coalesce(strIngredient2, '') = '', coalesce(strIngredient3, '') = '', coalesce(strIngredient4, '') = '', coalesce(strIngredient5, '') = '', coalesce(strIngredient6, '') = '', coalesce(strIngredient7, '') = '', coalesce(strIngredient8, '') = '', coalesce(strIngredient9, '') = '', coalesce(strIngredient10, '') = '', coalesce(strIngredient11, '') = '', coalesce(strIngredient12, '') = '', coalesce(strIngredient13, '') = '', coalesce(strIngredient14, '') = '', coalesce(strIngredient15, '') = ''], true) - 1, 15) AS INTEGER) AS n_slots, count(*) AS n_records
FROM kept GROUP BY 1
