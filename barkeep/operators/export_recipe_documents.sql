-- Each stored drink as a document with its lines in measurement-id order.
WITH l AS (SELECT m.drink_id, m.measurement_id, i.ingredient_name, m.original_measurement, m.measurement
           FROM stored_measurements m LEFT JOIN stored_ingredients i ON i.ingredient_id = m.ingredient_id
           WHERE m.drink_id IN (SELECT drink_id FROM stored_drinks)),
g AS (SELECT drink_id, list(ingredient_name ORDER BY measurement_id) AS ingredients,
             list(original_measurement ORDER BY measurement_id) AS measures,
             list(measurement ORDER BY measurement_id) AS measurements FROM l GROUP BY drink_id)
SELECT d.drink_id, d.drink_name, d.category, d.is_alcoholic, d.glass,
       coalesce(g.ingredients, []::VARCHAR[]) AS ingredients, coalesce(g.measures, []::VARCHAR[]) AS measures,
       coalesce(g.measurements, []::VARCHAR[]) AS measurements
FROM stored_drinks d LEFT JOIN g ON g.drink_id = d.drink_id
