-- Menu items whose name or description has a word equal to 'curry' or
-- 'garlic' ignoring case and accents, with the number of distinct terms.
WITH words AS (
  SELECT item_id, restaurant_id,
         unnest(regexp_split_to_array(concat_ws(' ', name, description), '[^\p{L}\p{N}]+')) AS w
  FROM menu_items)
SELECT item_id, restaurant_id, count(DISTINCT strip_accents(lower(w)))::INTEGER AS matched_terms
FROM words
WHERE strip_accents(lower(w)) IN ('curry', 'garlic')
GROUP BY item_id, restaurant_id
