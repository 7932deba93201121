-- Rows with German text that the load rejects, with the reason.
WITH considered AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(idDrink, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+')
                 THEN TRY_CAST(regexp_replace(idDrink, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS drink_id
  FROM recipe_feed WHERE strInstructionsDE IS NOT NULL AND strInstructionsDE <> '')
SELECT source_seq, source_pos, idDrink, 'bad_id' AS reason FROM considered WHERE drink_id IS NULL
UNION ALL
SELECT source_seq, source_pos, idDrink, 'duplicate_id' FROM (
  SELECT *, row_number() OVER (PARTITION BY drink_id ORDER BY fetched_at, source_seq, source_pos) AS rn
  FROM considered WHERE drink_id IS NOT NULL) WHERE rn > 1
