-- Negative order totals, non-positive quantities, ratings outside 1 to 5.
SELECT 'food_orders' AS table_name, 'total_non_negative' AS rule, CAST(order_id AS VARCHAR) AS row_key, CAST(total AS VARCHAR) AS value FROM food_orders WHERE total < 0
UNION ALL
SELECT 'order_lines', 'quantity_positive', CASE WHEN order_id IS NOT NULL AND item_id IS NOT NULL THEN CAST(order_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR) END, CAST(quantity AS VARCHAR) FROM order_lines WHERE quantity <= 0
UNION ALL
SELECT 'reviews', 'rating_1_to_5', CAST(review_id AS VARCHAR), CAST(rating AS VARCHAR) FROM reviews WHERE rating < 1 OR rating > 5
