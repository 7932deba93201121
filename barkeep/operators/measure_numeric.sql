-- The leading number of gram texts, 0.0 when none leads.
SELECT measurement_id, measurement,
       coalesce(TRY_CAST(nullif(regexp_extract(substr(measurement, 1, greatest(length(measurement) - 2, 0)),
           '^[ \t\n\f\r\x0b]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0) AS grams
FROM stored_measurements
WHERE measurement ILIKE '% g'
