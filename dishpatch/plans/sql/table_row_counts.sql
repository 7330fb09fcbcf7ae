-- Rows of every table as given.
SELECT 'app_users' AS table_name, count(*)::BIGINT AS row_count FROM app_users
UNION ALL
SELECT 'customer_accounts' AS table_name, count(*)::BIGINT AS row_count FROM customer_accounts
UNION ALL
SELECT 'addresses' AS table_name, count(*)::BIGINT AS row_count FROM addresses
UNION ALL
SELECT 'restaurants' AS table_name, count(*)::BIGINT AS row_count FROM restaurants
UNION ALL
SELECT 'menu_items' AS table_name, count(*)::BIGINT AS row_count FROM menu_items
UNION ALL
SELECT 'couriers' AS table_name, count(*)::BIGINT AS row_count FROM couriers
UNION ALL
SELECT 'food_orders' AS table_name, count(*)::BIGINT AS row_count FROM food_orders
UNION ALL
SELECT 'order_lines' AS table_name, count(*)::BIGINT AS row_count FROM order_lines
UNION ALL
SELECT 'payments' AS table_name, count(*)::BIGINT AS row_count FROM payments
UNION ALL
SELECT 'deliveries' AS table_name, count(*)::BIGINT AS row_count FROM deliveries
UNION ALL
SELECT 'reviews' AS table_name, count(*)::BIGINT AS row_count FROM reviews
UNION ALL
SELECT 'order_changes' AS table_name, count(*)::BIGINT AS row_count FROM order_changes
