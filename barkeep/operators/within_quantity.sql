-- Distinct names of drinks with a sambuca line of at most 15 grams.
SELECT DISTINCT d.drink_name
FROM stored_drinks d
JOIN stored_measurements m ON d.drink_id = m.drink_id
JOIN stored_ingredients i ON m.ingredient_id = i.ingredient_id
WHERE i.ingredient_name ILIKE '%ambuca%'
  AND m.measurement ILIKE '% g'
  AND coalesce(TRY_CAST(nullif(regexp_extract(substr(m.measurement, 1, greatest(length(m.measurement) - 2, 0)),
        '^[ \t\n\f\r\x0b]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0) <= 15
