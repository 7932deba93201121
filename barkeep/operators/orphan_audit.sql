-- Bridge rows whose drink or ingredient is missing.
SELECT m.measurement_id, m.drink_id, m.ingredient_id,
       CASE WHEN nd AND ni THEN 'both' WHEN nd THEN 'drink' ELSE 'ingredient' END AS missing
FROM (
  SELECT m.*,
         (m.drink_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_drinks d WHERE d.drink_id = m.drink_id)) AS nd,
         (NOT EXISTS (SELECT 1 FROM stored_ingredients i WHERE i.ingredient_id = m.ingredient_id)) AS ni
  FROM stored_measurements m) m
WHERE nd OR ni
