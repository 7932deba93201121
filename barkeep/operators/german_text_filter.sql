-- Feed rows that carry German instructions: non-null and not empty, no trimming; copies stay.
SELECT source_seq, source_pos, idDrink, strDrink, strInstructionsDE
FROM recipe_feed
WHERE strInstructionsDE IS NOT NULL AND strInstructionsDE <> ''
