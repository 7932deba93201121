-- Converted gram statistics per ingredient over lines of known drinks.
WITH l AS (SELECT m.* FROM stored_measurements m WHERE m.drink_id IN (SELECT drink_id FROM stored_drinks)),
conv_t AS (
  SELECT m, regexp_extract_all(m, '[^\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS toks FROM (SELECT DISTINCT original_measurement FROM l) AS texts(m)),
conv_q AS (
  SELECT m, len(toks) AS nt, lower(toks[len(toks)]) AS unit,
         list_reduce(list_prepend({'ok': true, 'n': 0.0::DOUBLE, 'd': 1.0::DOUBLE},
           list_transform(toks[1:len(toks) - 1], lambda x:
             CASE WHEN regexp_full_match(x, '[+-]?[0-9]+/[0-9]+')
                  THEN {'ok': CAST(split_part(x, '/', 2) AS DOUBLE) <> 0,
                        'n': CAST(split_part(x, '/', 1) AS DOUBLE),
                        'd': CASE WHEN CAST(split_part(x, '/', 2) AS DOUBLE) = 0 THEN 1.0 ELSE CAST(split_part(x, '/', 2) AS DOUBLE) END}
                  WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN {'ok': true,
                        'n': CASE WHEN coalesce(TRY_CAST(nullif(regexp_extract(x, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 4), '') AS DOUBLE), 0) - length(regexp_extract(x, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 3)) >= 0
                                  THEN CAST(regexp_extract(x, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 1) || regexp_extract(x, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 2) || regexp_extract(x, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 3) AS DOUBLE)
                                       * pow(10.0, coalesce(TRY_CAST(nullif(regexp_extract(x, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 4), '') AS DOUBLE), 0) - length(regexp_extract(x, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 3)))
                                  ELSE CAST(regexp_extract(x, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 1) || regexp_extract(x, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 2) || regexp_extract(x, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 3) AS DOUBLE) END,
                        'd': CASE WHEN coalesce(TRY_CAST(nullif(regexp_extract(x, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 4), '') AS DOUBLE), 0) - length(regexp_extract(x, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 3)) >= 0
                                  THEN 1.0
                                  ELSE pow(10.0, length(regexp_extract(x, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 3)) - coalesce(TRY_CAST(nullif(regexp_extract(x, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 4), '') AS DOUBLE), 0)) END}
                  ELSE {'ok': false, 'n': 0.0::DOUBLE, 'd': 1.0::DOUBLE} END)),
           lambda a, b: {'ok': a.ok AND b.ok, 'n': a.n * b.d + b.n * a.d, 'd': a.d * b.d}) AS s
  FROM conv_t),
conv_k AS (SELECT m, nt, s, CASE WHEN contains(unit, 'oz') THEN 'oz' WHEN contains(unit, 'cl') THEN 'cl' WHEN contains(unit, 'ml') THEN 'ml' WHEN contains(unit, 'tblsp') THEN 'tblsp' WHEN contains(unit, 'tsp') THEN 'tsp' WHEN contains(unit, 'cup') THEN 'cup' WHEN contains(unit, 'glass') THEN 'glass' WHEN contains(unit, 'can') THEN 'can' WHEN contains(unit, 'drop') THEN 'drop' WHEN contains(unit, 'splash') THEN 'splash' WHEN contains(unit, 'shot') THEN 'shot' END AS unit_key FROM conv_q),
conv_g AS (
  SELECT m, unit_key, s.ok AND nt >= 2 AND unit_key IS NOT NULL AS ok0,
         CASE WHEN unit_key IN ('cl', 'ml', 'cup', 'glass', 'shot') THEN (s.n * CASE unit_key WHEN 'oz' THEN 28.3::DOUBLE WHEN 'cl' THEN 10::DOUBLE WHEN 'ml' THEN 1::DOUBLE WHEN 'tblsp' THEN 14.2::DOUBLE WHEN 'tsp' THEN 5.7::DOUBLE WHEN 'cup' THEN 240::DOUBLE WHEN 'glass' THEN 240::DOUBLE WHEN 'can' THEN 304.8::DOUBLE WHEN 'drop' THEN 0.05::DOUBLE WHEN 'splash' THEN 5.91::DOUBLE WHEN 'shot' THEN 44::DOUBLE END) / s.d ELSE (s.n / s.d) * CASE unit_key WHEN 'oz' THEN 28.3::DOUBLE WHEN 'cl' THEN 10::DOUBLE WHEN 'ml' THEN 1::DOUBLE WHEN 'tblsp' THEN 14.2::DOUBLE WHEN 'tsp' THEN 5.7::DOUBLE WHEN 'cup' THEN 240::DOUBLE WHEN 'glass' THEN 240::DOUBLE WHEN 'can' THEN 304.8::DOUBLE WHEN 'drop' THEN 0.05::DOUBLE WHEN 'splash' THEN 5.91::DOUBLE WHEN 'shot' THEN 44::DOUBLE END END + 0.0 AS g
  FROM conv_k),
conv AS (
  SELECT m AS original,
         CASE WHEN m IS NOT NULL AND ok0 AND isfinite(g) THEN printf('%.2f', g) || ' g' ELSE m END AS converted,
         CASE WHEN m IS NOT NULL AND ok0 AND isfinite(g) THEN unit_key END AS unit_key,
         CASE WHEN m IS NOT NULL AND ok0 AND isfinite(g) THEN CAST(printf('%.2f', g) AS DOUBLE) END AS grams
  FROM conv_g)
SELECT l.ingredient_id, any_value(i.ingredient_name) AS ingredient_name, count(*) AS n_converted,
       sum(c.grams) AS total_grams, avg(c.grams) AS avg_grams, min(c.grams) AS min_grams, max(c.grams) AS max_grams
FROM l JOIN conv c ON c.original IS NOT DISTINCT FROM l.original_measurement
LEFT JOIN stored_ingredients i ON i.ingredient_id = l.ingredient_id
WHERE c.grams IS NOT NULL
GROUP BY l.ingredient_id
