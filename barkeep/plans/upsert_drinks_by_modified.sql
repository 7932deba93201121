-- The stored drinks merged with the newest feed version of each id.
WITH considered AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(idDrink, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(idDrink, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS drink_id, CASE WHEN regexp_full_match(dateModified, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(TRY_STRPTIME(dateModified, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS d FROM recipe_feed
  WHERE strInstructionsDE IS NOT NULL AND strInstructionsDE <> ''),
inc AS (
  SELECT drink_id, strDrink AS drink_name, strTags AS tags, strVideo AS video_link, strCategory AS category,
       strIBA AS iba_category, strAlcoholic AS is_alcoholic, strGlass AS glass, strInstructions AS instructions,
       strInstructionsDE AS instructions_de, strInstructionsES AS instructions_es, strInstructionsIT AS instructions_it,
       strDrinkThumb AS thumbnail_link, CASE WHEN regexp_full_match(dateModified, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(TRY_STRPTIME(dateModified, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS date_modified FROM (
    SELECT *, row_number() OVER (PARTITION BY drink_id ORDER BY d DESC NULLS LAST, fetched_at, source_seq, source_pos) AS rn
    FROM considered WHERE drink_id IS NOT NULL) WHERE rn = 1),
j AS (SELECT s.drink_id AS s_id, i.drink_id AS i_id, s.date_modified AS s_d, i.date_modified AS i_d,
             s AS srow, i AS irow FROM stored_drinks s FULL OUTER JOIN inc i ON s.drink_id = i.drink_id),
k AS (SELECT *, CASE WHEN s_id IS NULL THEN 'inserted'
                     WHEN i_id IS NOT NULL AND i_d IS NOT NULL AND (s_d IS NULL OR s_d < i_d) THEN 'updated'
                     ELSE 'unchanged' END AS change FROM j)
SELECT unnest(CASE WHEN change IN ('inserted', 'updated') THEN irow ELSE srow END), change FROM k
