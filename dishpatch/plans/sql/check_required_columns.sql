-- One row per NULL in a column the schema declares required.
SELECT 'app_users' AS table_name, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS row_key FROM app_users WHERE user_id IS NULL
UNION ALL
SELECT 'app_users' AS table_name, 'full_name' AS column_name, CAST(user_id AS VARCHAR) AS row_key FROM app_users WHERE full_name IS NULL
UNION ALL
SELECT 'app_users' AS table_name, 'email' AS column_name, CAST(user_id AS VARCHAR) AS row_key FROM app_users WHERE email IS NULL
UNION ALL
SELECT 'app_users' AS table_name, 'role' AS column_name, CAST(user_id AS VARCHAR) AS row_key FROM app_users WHERE role IS NULL
UNION ALL
SELECT 'app_users' AS table_name, 'created_at' AS column_name, CAST(user_id AS VARCHAR) AS row_key FROM app_users WHERE created_at IS NULL
UNION ALL
SELECT 'customer_accounts' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS row_key FROM customer_accounts WHERE customer_id IS NULL
UNION ALL
SELECT 'customer_accounts' AS table_name, 'loyalty_status' AS column_name, CAST(customer_id AS VARCHAR) AS row_key FROM customer_accounts WHERE loyalty_status IS NULL
UNION ALL
SELECT 'addresses' AS table_name, 'address_id' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM addresses WHERE address_id IS NULL
UNION ALL
SELECT 'addresses' AS table_name, 'customer_id' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM addresses WHERE customer_id IS NULL
UNION ALL
SELECT 'addresses' AS table_name, 'address_line' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM addresses WHERE address_line IS NULL
UNION ALL
SELECT 'addresses' AS table_name, 'city' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM addresses WHERE city IS NULL
UNION ALL
SELECT 'addresses' AS table_name, 'province' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM addresses WHERE province IS NULL
UNION ALL
SELECT 'addresses' AS table_name, 'postal_code' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM addresses WHERE postal_code IS NULL
UNION ALL
SELECT 'addresses' AS table_name, 'country' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM addresses WHERE country IS NULL
UNION ALL
SELECT 'addresses' AS table_name, 'is_default' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM addresses WHERE is_default IS NULL
UNION ALL
SELECT 'restaurants' AS table_name, 'restaurant_id' AS column_name, CAST(restaurant_id AS VARCHAR) AS row_key FROM restaurants WHERE restaurant_id IS NULL
UNION ALL
SELECT 'restaurants' AS table_name, 'owner_user_id' AS column_name, CAST(restaurant_id AS VARCHAR) AS row_key FROM restaurants WHERE owner_user_id IS NULL
UNION ALL
SELECT 'restaurants' AS table_name, 'name' AS column_name, CAST(restaurant_id AS VARCHAR) AS row_key FROM restaurants WHERE name IS NULL
UNION ALL
SELECT 'restaurants' AS table_name, 'cuisine_type' AS column_name, CAST(restaurant_id AS VARCHAR) AS row_key FROM restaurants WHERE cuisine_type IS NULL
UNION ALL
SELECT 'menu_items' AS table_name, 'item_id' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM menu_items WHERE item_id IS NULL
UNION ALL
SELECT 'menu_items' AS table_name, 'menu_id' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM menu_items WHERE menu_id IS NULL
UNION ALL
SELECT 'menu_items' AS table_name, 'restaurant_id' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM menu_items WHERE restaurant_id IS NULL
UNION ALL
SELECT 'menu_items' AS table_name, 'menu_title' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM menu_items WHERE menu_title IS NULL
UNION ALL
SELECT 'menu_items' AS table_name, 'menu_is_active' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM menu_items WHERE menu_is_active IS NULL
UNION ALL
SELECT 'menu_items' AS table_name, 'name' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM menu_items WHERE name IS NULL
UNION ALL
SELECT 'menu_items' AS table_name, 'price' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM menu_items WHERE price IS NULL
UNION ALL
SELECT 'menu_items' AS table_name, 'is_veg' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM menu_items WHERE is_veg IS NULL
UNION ALL
SELECT 'couriers' AS table_name, 'courier_id' AS column_name, CAST(courier_id AS VARCHAR) AS row_key FROM couriers WHERE courier_id IS NULL
UNION ALL
SELECT 'couriers' AS table_name, 'user_id' AS column_name, CAST(courier_id AS VARCHAR) AS row_key FROM couriers WHERE user_id IS NULL
UNION ALL
SELECT 'couriers' AS table_name, 'vehicle_type' AS column_name, CAST(courier_id AS VARCHAR) AS row_key FROM couriers WHERE vehicle_type IS NULL
UNION ALL
SELECT 'couriers' AS table_name, 'license_no' AS column_name, CAST(courier_id AS VARCHAR) AS row_key FROM couriers WHERE license_no IS NULL
UNION ALL
SELECT 'couriers' AS table_name, 'is_active' AS column_name, CAST(courier_id AS VARCHAR) AS row_key FROM couriers WHERE is_active IS NULL
UNION ALL
SELECT 'food_orders' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM food_orders WHERE order_id IS NULL
UNION ALL
SELECT 'food_orders' AS table_name, 'customer_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM food_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'food_orders' AS table_name, 'restaurant_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM food_orders WHERE restaurant_id IS NULL
UNION ALL
SELECT 'food_orders' AS table_name, 'address_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM food_orders WHERE address_id IS NULL
UNION ALL
SELECT 'food_orders' AS table_name, 'order_time' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM food_orders WHERE order_time IS NULL
UNION ALL
SELECT 'food_orders' AS table_name, 'status' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM food_orders WHERE status IS NULL
UNION ALL
SELECT 'food_orders' AS table_name, 'subtotal' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM food_orders WHERE subtotal IS NULL
UNION ALL
SELECT 'food_orders' AS table_name, 'tax' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM food_orders WHERE tax IS NULL
UNION ALL
SELECT 'food_orders' AS table_name, 'delivery_fee' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM food_orders WHERE delivery_fee IS NULL
UNION ALL
SELECT 'food_orders' AS table_name, 'total' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM food_orders WHERE total IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, CASE WHEN order_id IS NOT NULL AND item_id IS NOT NULL THEN CAST(order_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR) END AS row_key FROM order_lines WHERE order_id IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'item_id' AS column_name, CASE WHEN order_id IS NOT NULL AND item_id IS NOT NULL THEN CAST(order_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR) END AS row_key FROM order_lines WHERE item_id IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, CASE WHEN order_id IS NOT NULL AND item_id IS NOT NULL THEN CAST(order_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR) END AS row_key FROM order_lines WHERE quantity IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, CASE WHEN order_id IS NOT NULL AND item_id IS NOT NULL THEN CAST(order_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR) END AS row_key FROM order_lines WHERE unit_price IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'line_total' AS column_name, CASE WHEN order_id IS NOT NULL AND item_id IS NOT NULL THEN CAST(order_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR) END AS row_key FROM order_lines WHERE line_total IS NULL
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS column_name, CAST(payment_id AS VARCHAR) AS row_key FROM payments WHERE payment_id IS NULL
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, CAST(payment_id AS VARCHAR) AS row_key FROM payments WHERE order_id IS NULL
UNION ALL
SELECT 'payments' AS table_name, 'method' AS column_name, CAST(payment_id AS VARCHAR) AS row_key FROM payments WHERE method IS NULL
UNION ALL
SELECT 'payments' AS table_name, 'amount' AS column_name, CAST(payment_id AS VARCHAR) AS row_key FROM payments WHERE amount IS NULL
UNION ALL
SELECT 'payments' AS table_name, 'status' AS column_name, CAST(payment_id AS VARCHAR) AS row_key FROM payments WHERE status IS NULL
UNION ALL
SELECT 'deliveries' AS table_name, 'delivery_id' AS column_name, CAST(delivery_id AS VARCHAR) AS row_key FROM deliveries WHERE delivery_id IS NULL
UNION ALL
SELECT 'deliveries' AS table_name, 'order_id' AS column_name, CAST(delivery_id AS VARCHAR) AS row_key FROM deliveries WHERE order_id IS NULL
UNION ALL
SELECT 'deliveries' AS table_name, 'courier_id' AS column_name, CAST(delivery_id AS VARCHAR) AS row_key FROM deliveries WHERE courier_id IS NULL
UNION ALL
SELECT 'deliveries' AS table_name, 'status' AS column_name, CAST(delivery_id AS VARCHAR) AS row_key FROM deliveries WHERE status IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'review_id' AS column_name, CAST(review_id AS VARCHAR) AS row_key FROM reviews WHERE review_id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'order_id' AS column_name, CAST(review_id AS VARCHAR) AS row_key FROM reviews WHERE order_id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'customer_id' AS column_name, CAST(review_id AS VARCHAR) AS row_key FROM reviews WHERE customer_id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'restaurant_id' AS column_name, CAST(review_id AS VARCHAR) AS row_key FROM reviews WHERE restaurant_id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'rating' AS column_name, CAST(review_id AS VARCHAR) AS row_key FROM reviews WHERE rating IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'created_at' AS column_name, CAST(review_id AS VARCHAR) AS row_key FROM reviews WHERE created_at IS NULL
