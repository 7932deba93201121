-- Typed drinks rows of the kept feed records.
WITH considered AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(idDrink, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+')
                 THEN TRY_CAST(regexp_replace(idDrink, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS drink_id
  FROM recipe_feed WHERE strInstructionsDE IS NOT NULL AND strInstructionsDE <> ''),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY drink_id ORDER BY fetched_at, source_seq, source_pos) AS rn
                 FROM considered WHERE drink_id IS NOT NULL) WHERE rn = 1)
SELECT drink_id, strDrink AS drink_name, strTags AS tags, strVideo AS video_link, strCategory AS category,
       strIBA AS iba_category, strAlcoholic AS is_alcoholic, strGlass AS glass, strInstructions AS instructions,
       strInstructionsDE AS instructions_de, strInstructionsES AS instructions_es, strInstructionsIT AS instructions_it,
       strDrinkThumb AS thumbnail_link,
       CASE WHEN regexp_full_match(dateModified, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(TRY_STRPTIME(dateModified, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS date_modified
FROM kept
