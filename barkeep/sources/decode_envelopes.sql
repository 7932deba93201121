-- One wide record per element of each usable drinks array.
WITH ok AS (
  SELECT * FROM feed_responses
  WHERE status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.drinks') = 'ARRAY' AND json_array_length(body, '$.drinks') > 0),
e AS (SELECT request_id, search_key, requested_at, unnest(range(CAST(json_array_length(body, '$.drinks') AS BIGINT))) AS source_pos, body FROM ok),
r AS (SELECT request_id, search_key, requested_at, source_pos, json_extract(body, '$.drinks[' || source_pos || ']') AS e FROM e)
SELECT request_id, CAST(source_pos AS BIGINT) AS source_pos, search_key, requested_at,
       json_extract_string(e, '$.idDrink') AS idDrink,
       json_extract_string(e, '$.strDrink') AS strDrink,
       json_extract_string(e, '$.strTags') AS strTags,
       json_extract_string(e, '$.strVideo') AS strVideo,
       json_extract_string(e, '$.strCategory') AS strCategory,
       json_extract_string(e, '$.strIBA') AS strIBA,
       json_extract_string(e, '$.strAlcoholic') AS strAlcoholic,
       json_extract_string(e, '$.strGlass') AS strGlass,
       json_extract_string(e, '$.strInstructions') AS strInstructions,
       json_extract_string(e, '$.strInstructionsDE') AS strInstructionsDE,
       json_extract_string(e, '$.strInstructionsES') AS strInstructionsES,
       json_extract_string(e, '$.strInstructionsIT') AS strInstructionsIT,
       json_extract_string(e, '$.strDrinkThumb') AS strDrinkThumb,
       json_extract_string(e, '$.dateModified') AS dateModified,
       json_extract_string(e, '$.strIngredient1') AS strIngredient1,
       json_extract_string(e, '$.strIngredient2') AS strIngredient2,
       json_extract_string(e, '$.strIngredient3') AS strIngredient3,
       json_extract_string(e, '$.strIngredient4') AS strIngredient4,
       json_extract_string(e, '$.strIngredient5') AS strIngredient5,
       json_extract_string(e, '$.strIngredient6') AS strIngredient6,
       json_extract_string(e, '$.strIngredient7') AS strIngredient7,
       json_extract_string(e, '$.strIngredient8') AS strIngredient8,
       json_extract_string(e, '$.strIngredient9') AS strIngredient9,
       json_extract_string(e, '$.strIngredient10') AS strIngredient10,
       json_extract_string(e, '$.strIngredient11') AS strIngredient11,
       json_extract_string(e, '$.strIngredient12') AS strIngredient12,
       json_extract_string(e, '$.strIngredient13') AS strIngredient13,
       json_extract_string(e, '$.strIngredient14') AS strIngredient14,
       json_extract_string(e, '$.strIngredient15') AS strIngredient15,
       json_extract_string(e, '$.strMeasure1') AS strMeasure1,
       json_extract_string(e, '$.strMeasure2') AS strMeasure2,
       json_extract_string(e, '$.strMeasure3') AS strMeasure3,
       json_extract_string(e, '$.strMeasure4') AS strMeasure4,
       json_extract_string(e, '$.strMeasure5') AS strMeasure5,
       json_extract_string(e, '$.strMeasure6') AS strMeasure6,
       json_extract_string(e, '$.strMeasure7') AS strMeasure7,
       json_extract_string(e, '$.strMeasure8') AS strMeasure8,
       json_extract_string(e, '$.strMeasure9') AS strMeasure9,
       json_extract_string(e, '$.strMeasure10') AS strMeasure10,
       json_extract_string(e, '$.strMeasure11') AS strMeasure11,
       json_extract_string(e, '$.strMeasure12') AS strMeasure12,
       json_extract_string(e, '$.strMeasure13') AS strMeasure13,
       json_extract_string(e, '$.strMeasure14') AS strMeasure14,
       json_extract_string(e, '$.strMeasure15') AS strMeasure15
FROM r
