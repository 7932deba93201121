-- Drinks whose name matches the default pattern, any category.
SELECT drink_id, drink_name, category FROM stored_drinks WHERE drink_name ILIKE '%sour%'
