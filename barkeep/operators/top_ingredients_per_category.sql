-- Most used ingredients per category, ranks up to 3 with ties.
WITH u AS (
  SELECT d.category, m.ingredient_id, any_value(i.ingredient_name) AS ingredient_name, count(DISTINCT d.drink_id) AS n_drinks
  FROM stored_drinks d JOIN stored_measurements m ON d.drink_id = m.drink_id
  JOIN stored_ingredients i ON i.ingredient_id = m.ingredient_id
  GROUP BY d.category, m.ingredient_id)
SELECT category, CAST(rank AS INTEGER) AS rank, ingredient_id, ingredient_name, n_drinks FROM (
  SELECT *, rank() OVER (PARTITION BY category ORDER BY n_drinks DESC) AS rank FROM u) WHERE rank <= 3
