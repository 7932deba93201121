-- Sizes of the tables loaded from raw responses; rejects include failed requests.
WITH ok AS (
  SELECT * FROM feed_responses
  WHERE status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.drinks') = 'ARRAY' AND json_array_length(body, '$.drinks') > 0),
e AS (SELECT request_id, search_key, requested_at, unnest(range(CAST(json_array_length(body, '$.drinks') AS BIGINT))) AS source_pos, body FROM ok),
dec AS (SELECT request_id AS source_seq, source_pos, search_key, requested_at AS fetched_at,
               json_extract_string(body, '$.drinks[' || source_pos || '].idDrink') AS idDrink, json_extract_string(body, '$.drinks[' || source_pos || '].strDrink') AS strDrink, json_extract_string(body, '$.drinks[' || source_pos || '].strTags') AS strTags, json_extract_string(body, '$.drinks[' || source_pos || '].strVideo') AS strVideo, json_extract_string(body, '$.drinks[' || source_pos || '].strCategory') AS strCategory, json_extract_string(body, '$.drinks[' || source_pos || '].strIBA') AS strIBA, json_extract_string(body, '$.drinks[' || source_pos || '].strAlcoholic') AS strAlcoholic, json_extract_string(body, '$.drinks[' || source_pos || '].strGlass') AS strGlass, json_extract_string(body, '$.drinks[' || source_pos || '].strInstructions') AS strInstructions, json_extract_string(body, '$.drinks[' || source_pos || '].strInstructionsDE') AS strInstructionsDE, json_extract_string(body, '$.drinks[' || source_pos || '].strInstructionsES') AS strInstructionsES, json_extract_string(body, '$.drinks[' || source_pos || '].strInstructionsIT') AS strInstructionsIT, json_extract_string(body, '$.drinks[' || source_pos || '].strDrinkThumb') AS strDrinkThumb, json_extract_string(body, '$.drinks[' || source_pos || '].dateModified') AS dateModified, json_extract_string(body, '$.drinks[' || source_pos || '].strIngredient1') AS strIngredient1, json_extract_string(body, '$.drinks[' || source_pos || '].strIngredient2') AS strIngredient2, json_extract_string(body, '$.drinks[' || source_pos || '].strIngredient3') AS strIngredient3, json_extract_string(body, '$.drinks[' || source_pos || '].strIngredient4') AS strIngredient4, json_extract_string(body, '$.drinks[' || source_pos || '].strIngredient5') AS strIngredient5, json_extract_string(body, '$.drinks[' || source_pos || '].strIngredient6') AS strIngredient6, json_extract_string(body, '$.drinks[' || source_pos || '].strIngredient7') AS strIngredient7, json_extract_string(body, '$.drinks[' || source_pos || '].strIngredient8') AS strIngredient8, json_extract_string(body, '$.drinks[' || source_pos || '].strIngredient9') AS strIngredient9, json_extract_string(body, '$.drinks[' || source_pos || '].strIngredient10') AS strIngredient10, json_extract_string(body, '$.drinks[' || source_pos || '].strIngredient11') AS strIngredient11, json_extract_string(body, '$.drinks[' || source_pos || '].strIngredient12') AS strIngredient12, json_extract_string(body, '$.drinks[' || source_pos || '].strIngredient13') AS strIngredient13, json_extract_string(body, '$.drinks[' || source_pos || '].strIngredient14') AS strIngredient14, json_extract_string(body, '$.drinks[' || source_pos || '].strIngredient15') AS strIngredient15, json_extract_string(body, '$.drinks[' || source_pos || '].strMeasure1') AS strMeasure1, json_extract_string(body, '$.drinks[' || source_pos || '].strMeasure2') AS strMeasure2, json_extract_string(body, '$.drinks[' || source_pos || '].strMeasure3') AS strMeasure3, json_extract_string(body, '$.drinks[' || source_pos || '].strMeasure4') AS strMeasure4, json_extract_string(body, '$.drinks[' || source_pos || '].strMeasure5') AS strMeasure5, json_extract_string(body, '$.drinks[' || source_pos || '].strMeasure6') AS strMeasure6, json_extract_string(body, '$.drinks[' || source_pos || '].strMeasure7') AS strMeasure7, json_extract_string(body, '$.drinks[' || source_pos || '].strMeasure8') AS strMeasure8, json_extract_string(body, '$.drinks[' || source_pos || '].strMeasure9') AS strMeasure9, json_extract_string(body, '$.drinks[' || source_pos || '].strMeasure10') AS strMeasure10, json_extract_string(body, '$.drinks[' || source_pos || '].strMeasure11') AS strMeasure11, json_extract_string(body, '$.drinks[' || source_pos || '].strMeasure12') AS strMeasure12, json_extract_string(body, '$.drinks[' || source_pos || '].strMeasure13') AS strMeasure13, json_extract_string(body, '$.drinks[' || source_pos || '].strMeasure14') AS strMeasure14, json_extract_string(body, '$.drinks[' || source_pos || '].strMeasure15') AS strMeasure15
        FROM e),
failed AS (
  SELECT request_id FROM feed_responses
  WHERE NOT coalesce(CASE WHEN status = 200 AND coalesce(json_valid(body), false)
                          THEN json_type(body) = 'OBJECT' AND json_type(body, '$.drinks') IN ('NULL', 'ARRAY') END, false)),
considered AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(idDrink, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(idDrink, '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS drink_id FROM dec WHERE strInstructionsDE IS NOT NULL AND strInstructionsDE <> ''),
kept AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY drink_id ORDER BY fetched_at, source_seq, source_pos) AS rn
                 FROM considered WHERE drink_id IS NOT NULL) WHERE rn = 1),
kslots AS (
  SELECT drink_id, fetched_at, source_seq, source_pos, s.slot AS slot, s.name AS ingredient_name, s.measure AS measure
  FROM (SELECT *, unnest([{'slot': 1, 'name': strIngredient1, 'measure': strMeasure1}, {'slot': 2, 'name': strIngredient2, 'measure': strMeasure2}, {'slot': 3, 'name': strIngredient3, 'measure': strMeasure3}, {'slot': 4, 'name': strIngredient4, 'measure': strMeasure4}, {'slot': 5, 'name': strIngredient5, 'measure': strMeasure5}, {'slot': 6, 'name': strIngredient6, 'measure': strMeasure6}, {'slot': 7, 'name': strIngredient7, 'measure': strMeasure7}, {'slot': 8, 'name': strIngredient8, 'measure': strMeasure8}, {'slot': 9, 'name': strIngredient9, 'measure': strMeasure9}, {'slot': 10, 'name': strIngredient10, 'measure': strMeasure10}, {'slot': 11, 'name': strIngredient11, 'measure': strMeasure11}, {'slot': 12, 'name': strIngredient12, 'measure': strMeasure12}, {'slot': 13, 'name': strIngredient13, 'measure': strMeasure13}, {'slot': 14, 'name': strIngredient14, 'measure': strMeasure14}, {'slot': 15, 'name': strIngredient15, 'measure': strMeasure15}]) AS s, list_position([coalesce(strIngredient1, '') = '', coalesce(strIngredient2, '') = '', coalesce(strIngredient3, '') = '', coalesce(strIngredient4, '') = '', coalesce(strIngredient5, '') = '', coalesce(strIngredient6, '') = '', coalesce(strIngredient7, '') = '', coalesce(strIngredient8, '') = '', coalesce(strIngredient9, '') = '', coalesce(strIngredient10, '') = '', coalesce(strIngredient11, '') = '', coalesce(strIngredient12, '') = '', coalesce(strIngredient13, '') = '', coalesce(strIngredient14, '') = '', coalesce(strIngredient15, '') = ''], true) AS first_gap FROM kept)
  WHERE first_gap IS NULL OR s.slot < first_gap),
dict AS (
  SELECT row_number() OVER (ORDER BY first) AS ingredient_id, ingredient_name
  FROM (SELECT ingredient_name, min((fetched_at, source_seq, source_pos, slot)) AS first FROM kslots GROUP BY 1)),
rejects AS (
  SELECT source_seq FROM considered WHERE drink_id IS NULL
  UNION ALL
  SELECT source_seq FROM (SELECT *, row_number() OVER (PARTITION BY drink_id ORDER BY fetched_at, source_seq, source_pos) AS rn
                          FROM considered WHERE drink_id IS NOT NULL) WHERE rn > 1)
SELECT (SELECT count(*) FROM kept) AS n_drinks, (SELECT count(*) FROM dict) AS n_ingredients,
       (SELECT count(*) FROM kslots) AS n_measurements,
       (SELECT count(*) FROM rejects) + (SELECT count(*) FROM failed) AS n_rejected
