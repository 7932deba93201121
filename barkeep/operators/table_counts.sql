-- Row counts of the three stored tables.
SELECT (SELECT count(*) FROM stored_drinks) AS n_drinks,
       (SELECT count(*) FROM stored_ingredients) AS n_ingredients,
       (SELECT count(*) FROM stored_measurements) AS n_measurements
