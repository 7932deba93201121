-- Drink ids that are new, missing or changed between the kept feed and the stored drinks.
WITH considered AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(idDrink, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(idDrink, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS drink_id FROM recipe_feed WHERE strInstructionsDE IS NOT NULL AND strInstructionsDE <> ''),
kept AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY drink_id ORDER BY fetched_at, source_seq, source_pos) AS rn
                 FROM considered WHERE drink_id IS NOT NULL) WHERE rn = 1),
f AS (SELECT drink_id, strDrink AS drink_name, strTags AS tags, strVideo AS video_link, strCategory AS category,
       strIBA AS iba_category, strAlcoholic AS is_alcoholic, strGlass AS glass, strInstructions AS instructions,
       strInstructionsDE AS instructions_de, strInstructionsES AS instructions_es, strInstructionsIT AS instructions_it,
       strDrinkThumb AS thumbnail_link, CASE WHEN regexp_full_match(dateModified, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(TRY_STRPTIME(dateModified, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS date_modified FROM kept),
j AS (SELECT s.drink_id AS s_id, f.drink_id AS f_id,
             list_filter([CASE WHEN s.drink_name IS DISTINCT FROM f.drink_name THEN 'drink_name' END, CASE WHEN s.tags IS DISTINCT FROM f.tags THEN 'tags' END, CASE WHEN s.video_link IS DISTINCT FROM f.video_link THEN 'video_link' END, CASE WHEN s.category IS DISTINCT FROM f.category THEN 'category' END, CASE WHEN s.iba_category IS DISTINCT FROM f.iba_category THEN 'iba_category' END, CASE WHEN s.is_alcoholic IS DISTINCT FROM f.is_alcoholic THEN 'is_alcoholic' END, CASE WHEN s.glass IS DISTINCT FROM f.glass THEN 'glass' END, CASE WHEN s.instructions IS DISTINCT FROM f.instructions THEN 'instructions' END, CASE WHEN s.instructions_de IS DISTINCT FROM f.instructions_de THEN 'instructions_de' END, CASE WHEN s.instructions_es IS DISTINCT FROM f.instructions_es THEN 'instructions_es' END, CASE WHEN s.instructions_it IS DISTINCT FROM f.instructions_it THEN 'instructions_it' END, CASE WHEN s.thumbnail_link IS DISTINCT FROM f.thumbnail_link THEN 'thumbnail_link' END, CASE WHEN s.date_modified IS DISTINCT FROM f.date_modified THEN 'date_modified' END], lambda x: x IS NOT NULL) AS diffs
      FROM stored_drinks s FULL OUTER JOIN f ON s.drink_id = f.drink_id)
SELECT coalesce(s_id, f_id) AS drink_id,
       CASE WHEN s_id IS NULL THEN 'new' WHEN f_id IS NULL THEN 'missing' ELSE 'changed' END AS change,
       CASE WHEN s_id IS NOT NULL AND f_id IS NOT NULL THEN diffs ELSE []::VARCHAR[] END AS changed_fields
FROM j WHERE s_id IS NULL OR f_id IS NULL OR len(diffs) > 0
