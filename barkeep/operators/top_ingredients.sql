-- Ingredients used by the most drinks, ranks up to 10 with ties.
WITH u AS (
  SELECT m.ingredient_id, any_value(i.ingredient_name) AS ingredient_name, count(DISTINCT m.drink_id) AS n_drinks
  FROM stored_measurements m JOIN stored_drinks d ON d.drink_id = m.drink_id
  LEFT JOIN stored_ingredients i ON i.ingredient_id = m.ingredient_id
  GROUP BY m.ingredient_id)
SELECT CAST(rank AS INTEGER) AS rank, ingredient_id, ingredient_name, n_drinks FROM (
  SELECT *, rank() OVER (ORDER BY n_drinks DESC) AS rank FROM u) WHERE rank <= 10
