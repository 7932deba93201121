-- Drinks per exact (category, alcohol label).
SELECT category, is_alcoholic, count(*) AS n_drinks FROM stored_drinks GROUP BY ALL
