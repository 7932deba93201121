-- The 20 most recently modified drinks, boundary ties kept.
SELECT drink_id, drink_name, date_modified FROM (
  SELECT *, rank() OVER (ORDER BY date_modified DESC) AS r FROM stored_drinks WHERE date_modified IS NOT NULL)
WHERE r <= 20
