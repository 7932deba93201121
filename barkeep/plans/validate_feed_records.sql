-- Distinct feed records with the sorted list of load rules they break.
WITH r AS (SELECT source_seq, source_pos, any_value(COLUMNS(* EXCLUDE (source_seq, source_pos))), count(*) AS copies
           FROM recipe_feed GROUP BY source_seq, source_pos),
i AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(idDrink, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(idDrink, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS drink_id, list_position([coalesce(strIngredient1, '') = '', coalesce(strIngredient2, '') = '', coalesce(strIngredient3, '') = '', coalesce(strIngredient4, '') = '', coalesce(strIngredient5, '') = '', coalesce(strIngredient6, '') = '', coalesce(strIngredient7, '') = '', coalesce(strIngredient8, '') = '', coalesce(strIngredient9, '') = '', coalesce(strIngredient10, '') = '', coalesce(strIngredient11, '') = '', coalesce(strIngredient12, '') = '', coalesce(strIngredient13, '') = '', coalesce(strIngredient14, '') = '', coalesce(strIngredient15, '') = ''], true) AS first_gap,
             list_transform([coalesce(strIngredient1, '') = '', coalesce(strIngredient2, '') = '', coalesce(strIngredient3, '') = '', coalesce(strIngredient4, '') = '', coalesce(strIngredient5, '') = '', coalesce(strIngredient6, '') = '', coalesce(strIngredient7, '') = '', coalesce(strIngredient8, '') = '', coalesce(strIngredient9, '') = '', coalesce(strIngredient10, '') = '', coalesce(strIngredient11, '') = '', coalesce(strIngredient12, '') = '', coalesce(strIngredient13, '') = '', coalesce(strIngredient14, '') = '', coalesce(strIngredient15, '') = ''], lambda x: NOT x) AS filled FROM r),
w AS (SELECT drink_id, min((fetched_at, source_seq, source_pos)) AS first FROM i WHERE drink_id IS NOT NULL GROUP BY drink_id),
p AS (
  SELECT i.source_seq, i.source_pos, i.idDrink,
         list_filter([
           CASE WHEN dateModified IS NOT NULL AND CASE WHEN regexp_full_match(dateModified, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(TRY_STRPTIME(dateModified, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END IS NULL THEN 'bad_date' END,
           CASE WHEN i.drink_id IS NULL THEN 'bad_id' END,
           CASE WHEN i.drink_id IS NOT NULL AND (i.fetched_at, i.source_seq, i.source_pos) <> w.first THEN 'duplicate_id' END,
           CASE WHEN strInstructionsDE IS NULL OR strInstructionsDE = '' THEN 'missing_german_text' END,
           CASE WHEN strDrink IS NULL OR regexp_full_match(strDrink, '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN 'missing_name' END,
           CASE WHEN copies > 1 THEN 'repeated_row' END,
           CASE WHEN first_gap IS NOT NULL AND len(list_filter(filled[first_gap + 1:], lambda x: x)) > 0 THEN 'slot_gap' END
         ], lambda x: x IS NOT NULL) AS problems
  FROM i LEFT JOIN w ON w.drink_id = i.drink_id)
SELECT * FROM p WHERE len(problems) > 0
