-- One row per child reference that points at no parent row.
SELECT 'customer_accounts' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS row_key, CAST(ch.customer_id AS BIGINT) AS missing_value FROM customer_accounts ch WHERE ch.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users pa WHERE pa.user_id = ch.customer_id)
UNION ALL
SELECT 'restaurants' AS table_name, 'owner_user_id' AS column_name, CAST(restaurant_id AS VARCHAR) AS row_key, CAST(ch.owner_user_id AS BIGINT) AS missing_value FROM restaurants ch WHERE ch.owner_user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users pa WHERE pa.user_id = ch.owner_user_id)
UNION ALL
SELECT 'couriers' AS table_name, 'user_id' AS column_name, CAST(courier_id AS VARCHAR) AS row_key, CAST(ch.user_id AS BIGINT) AS missing_value FROM couriers ch WHERE ch.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users pa WHERE pa.user_id = ch.user_id)
UNION ALL
SELECT 'addresses' AS table_name, 'customer_id' AS column_name, CAST(address_id AS VARCHAR) AS row_key, CAST(ch.customer_id AS BIGINT) AS missing_value FROM addresses ch WHERE ch.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_accounts pa WHERE pa.customer_id = ch.customer_id)
UNION ALL
SELECT 'food_orders' AS table_name, 'customer_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key, CAST(ch.customer_id AS BIGINT) AS missing_value FROM food_orders ch WHERE ch.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_accounts pa WHERE pa.customer_id = ch.customer_id)
UNION ALL
SELECT 'reviews' AS table_name, 'customer_id' AS column_name, CAST(review_id AS VARCHAR) AS row_key, CAST(ch.customer_id AS BIGINT) AS missing_value FROM reviews ch WHERE ch.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_accounts pa WHERE pa.customer_id = ch.customer_id)
UNION ALL
SELECT 'menu_items' AS table_name, 'restaurant_id' AS column_name, CAST(item_id AS VARCHAR) AS row_key, CAST(ch.restaurant_id AS BIGINT) AS missing_value FROM menu_items ch WHERE ch.restaurant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM restaurants pa WHERE pa.restaurant_id = ch.restaurant_id)
UNION ALL
SELECT 'food_orders' AS table_name, 'restaurant_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key, CAST(ch.restaurant_id AS BIGINT) AS missing_value FROM food_orders ch WHERE ch.restaurant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM restaurants pa WHERE pa.restaurant_id = ch.restaurant_id)
UNION ALL
SELECT 'reviews' AS table_name, 'restaurant_id' AS column_name, CAST(review_id AS VARCHAR) AS row_key, CAST(ch.restaurant_id AS BIGINT) AS missing_value FROM reviews ch WHERE ch.restaurant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM restaurants pa WHERE pa.restaurant_id = ch.restaurant_id)
UNION ALL
SELECT 'food_orders' AS table_name, 'address_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key, CAST(ch.address_id AS BIGINT) AS missing_value FROM food_orders ch WHERE ch.address_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM addresses pa WHERE pa.address_id = ch.address_id)
UNION ALL
SELECT 'order_lines' AS table_name, 'item_id' AS column_name, CASE WHEN order_id IS NOT NULL AND item_id IS NOT NULL THEN CAST(order_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR) END AS row_key, CAST(ch.item_id AS BIGINT) AS missing_value FROM order_lines ch WHERE ch.item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM menu_items pa WHERE pa.item_id = ch.item_id)
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, CASE WHEN order_id IS NOT NULL AND item_id IS NOT NULL THEN CAST(order_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR) END AS row_key, CAST(ch.order_id AS BIGINT) AS missing_value FROM order_lines ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM food_orders pa WHERE pa.order_id = ch.order_id)
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, CAST(payment_id AS VARCHAR) AS row_key, CAST(ch.order_id AS BIGINT) AS missing_value FROM payments ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM food_orders pa WHERE pa.order_id = ch.order_id)
UNION ALL
SELECT 'deliveries' AS table_name, 'order_id' AS column_name, CAST(delivery_id AS VARCHAR) AS row_key, CAST(ch.order_id AS BIGINT) AS missing_value FROM deliveries ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM food_orders pa WHERE pa.order_id = ch.order_id)
UNION ALL
SELECT 'reviews' AS table_name, 'order_id' AS column_name, CAST(review_id AS VARCHAR) AS row_key, CAST(ch.order_id AS BIGINT) AS missing_value FROM reviews ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM food_orders pa WHERE pa.order_id = ch.order_id)
UNION ALL
SELECT 'deliveries' AS table_name, 'courier_id' AS column_name, CAST(delivery_id AS VARCHAR) AS row_key, CAST(ch.courier_id AS BIGINT) AS missing_value FROM deliveries ch WHERE ch.courier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM couriers pa WHERE pa.courier_id = ch.courier_id)
