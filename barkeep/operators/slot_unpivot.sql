-- Loaded slots of every feed row: from slot 1 up to the first empty name.
WITH s AS (SELECT source_seq, source_pos, idDrink, unnest([{'slot': 1, 'name': strIngredient1, 'measure': strMeasure1}, {'slot': 2, 'name': strIngredient2, 'measure': strMeasure2}, {'slot': 3, 'name': strIngredient3, 'measure': strMeasure3}, {'slot': 4, 'name': strIngredient4, 'measure': strMeasure4}, {'slot': 5, 'name': strIngredient5, 'measure': strMeasure5}, {'slot': 6, 'name': strIngredient6, 'measure': strMeasure6}, {'slot': 7, 'name': strIngredient7, 'measure': strMeasure7}, {'slot': 8, 'name': strIngredient8, 'measure': strMeasure8}, {'slot': 9, 'name': strIngredient9, 'measure': strMeasure9}, {'slot': 10, 'name': strIngredient10, 'measure': strMeasure10}, {'slot': 11, 'name': strIngredient11, 'measure': strMeasure11}, {'slot': 12, 'name': strIngredient12, 'measure': strMeasure12}, {'slot': 13, 'name': strIngredient13, 'measure': strMeasure13}, {'slot': 14, 'name': strIngredient14, 'measure': strMeasure14}, {'slot': 15, 'name': strIngredient15, 'measure': strMeasure15}]) AS s,
                  list_position([coalesce(strIngredient1, '') = '', coalesce(strIngredient2, '') = '', coalesce(strIngredient3, '') = '', coalesce(strIngredient4, '') = '', coalesce(strIngredient5, '') = '', coalesce(strIngredient6, '') = '', coalesce(strIngredient7, '') = '', coalesce(strIngredient8, '') = '', coalesce(strIngredient9, '') = '', coalesce(strIngredient10, '') = '', coalesce(strIngredient11, '') = '', coalesce(strIngredient12, '') = '', coalesce(strIngredient13, '') = '', coalesce(strIngredient14, '') = '', coalesce(strIngredient15, '') = ''], true) AS first_gap FROM recipe_feed)
SELECT source_seq, source_pos, idDrink, CAST(s.slot AS INTEGER) AS slot, s.name AS ingredient_name, s.measure
FROM s WHERE first_gap IS NULL OR s.slot < first_gap
