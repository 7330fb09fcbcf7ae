-- One row per enum value outside its domain, compared ignoring case only.
SELECT 'app_users' AS table_name, 'role' AS column_name, CAST(user_id AS VARCHAR) AS row_key, role AS value FROM app_users WHERE role IS NOT NULL AND lower(role) NOT IN ('customer','restaurant_owner','courier','admin')
UNION ALL
SELECT 'customer_accounts' AS table_name, 'loyalty_status' AS column_name, CAST(customer_id AS VARCHAR) AS row_key, loyalty_status AS value FROM customer_accounts WHERE loyalty_status IS NOT NULL AND lower(loyalty_status) NOT IN ('bronze','silver','gold','platinum')
UNION ALL
SELECT 'couriers' AS table_name, 'vehicle_type' AS column_name, CAST(courier_id AS VARCHAR) AS row_key, vehicle_type AS value FROM couriers WHERE vehicle_type IS NOT NULL AND lower(vehicle_type) NOT IN ('bike','car','scooter')
UNION ALL
SELECT 'food_orders' AS table_name, 'status' AS column_name, CAST(order_id AS VARCHAR) AS row_key, status AS value FROM food_orders WHERE status IS NOT NULL AND lower(status) NOT IN ('placed','preparing','out_for_delivery','delivered','cancelled')
UNION ALL
SELECT 'payments' AS table_name, 'method' AS column_name, CAST(payment_id AS VARCHAR) AS row_key, method AS value FROM payments WHERE method IS NOT NULL AND lower(method) NOT IN ('card','wallet','cash','upi')
UNION ALL
SELECT 'payments' AS table_name, 'status' AS column_name, CAST(payment_id AS VARCHAR) AS row_key, status AS value FROM payments WHERE status IS NOT NULL AND lower(status) NOT IN ('paid','refunded','pending')
UNION ALL
SELECT 'deliveries' AS table_name, 'status' AS column_name, CAST(delivery_id AS VARCHAR) AS row_key, status AS value FROM deliveries WHERE status IS NOT NULL AND lower(status) NOT IN ('assigned','picked_up','delivered','failed')
