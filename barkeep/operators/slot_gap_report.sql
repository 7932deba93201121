-- Distinct records with filled names after an empty slot.
WITH r AS (SELECT DISTINCT * FROM recipe_feed),
g AS (SELECT source_seq, source_pos, idDrink, list_position([coalesce(strIngredient1, '') = '', coalesce(strIngredient2, '') = '', coalesce(strIngredient3, '') = '', coalesce(strIngredient4, '') = '', coalesce(strIngredient5, '') = '', coalesce(strIngredient6, '') = '', coalesce(strIngredient7, '') = '', coalesce(strIngredient8, '') = '', coalesce(strIngredient9, '') = '', coalesce(strIngredient10, '') = '', coalesce(strIngredient11, '') = '', coalesce(strIngredient12, '') = '', coalesce(strIngredient13, '') = '', coalesce(strIngredient14, '') = '', coalesce(strIngredient15, '') = ''], true) AS first_gap,
             list_transform([coalesce(strIngredient1, '') = '', coalesce(strIngredient2, '') = '', coalesce(strIngredient3, '') = '', coalesce(strIngredient4, '') = '', coalesce(strIngredient5, '') = '', coalesce(strIngredient6, '') = '', coalesce(strIngredient7, '') = '', coalesce(strIngredient8, '') = '', coalesce(strIngredient9, '') = '', coalesce(strIngredient10, '') = '', coalesce(strIngredient11, '') = '', coalesce(strIngredient12, '') = '', coalesce(strIngredient13, '') = '', coalesce(strIngredient14, '') = '', coalesce(strIngredient15, '') = ''], lambda x: NOT x) AS filled FROM r)
SELECT source_seq, source_pos, idDrink, CAST(first_gap AS INTEGER) AS first_gap,
       CAST(len(list_filter(filled[first_gap + 1:], lambda x: x)) AS INTEGER) AS n_lost
FROM g WHERE first_gap IS NOT NULL AND len(list_filter(filled[first_gap + 1:], lambda x: x)) > 0
