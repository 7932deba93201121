-- One row per distinct feed row.
SELECT DISTINCT * FROM recipe_feed
