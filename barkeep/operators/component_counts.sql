-- Non-null measurement lines per stored drink, zero included.
SELECT d.drink_id, d.drink_name, count(m.measurement) AS n
FROM stored_drinks d LEFT JOIN stored_measurements m ON d.drink_id = m.drink_id
GROUP BY d.drink_id, d.drink_name
