-- Text longer than its declared length (characters) and JSON that does not parse.
SELECT 'app_users' AS table_name, 'full_name' AS column_name, CAST(user_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM app_users WHERE length(full_name) > 100
UNION ALL
SELECT 'app_users' AS table_name, 'email' AS column_name, CAST(user_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM app_users WHERE length(email) > 120
UNION ALL
SELECT 'app_users' AS table_name, 'phone' AS column_name, CAST(user_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM app_users WHERE length(phone) > 20
UNION ALL
SELECT 'addresses' AS table_name, 'address_line' AS column_name, CAST(address_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM addresses WHERE length(address_line) > 120
UNION ALL
SELECT 'addresses' AS table_name, 'city' AS column_name, CAST(address_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM addresses WHERE length(city) > 60
UNION ALL
SELECT 'addresses' AS table_name, 'province' AS column_name, CAST(address_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM addresses WHERE length(province) > 10
UNION ALL
SELECT 'addresses' AS table_name, 'postal_code' AS column_name, CAST(address_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM addresses WHERE length(postal_code) > 10
UNION ALL
SELECT 'addresses' AS table_name, 'country' AS column_name, CAST(address_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM addresses WHERE length(country) > 60
UNION ALL
SELECT 'restaurants' AS table_name, 'name' AS column_name, CAST(restaurant_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM restaurants WHERE length(name) > 120
UNION ALL
SELECT 'restaurants' AS table_name, 'cuisine_type' AS column_name, CAST(restaurant_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM restaurants WHERE length(cuisine_type) > 40
UNION ALL
SELECT 'restaurants' AS table_name, 'phone' AS column_name, CAST(restaurant_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM restaurants WHERE length(phone) > 20
UNION ALL
SELECT 'restaurants' AS table_name, 'city' AS column_name, CAST(restaurant_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM restaurants WHERE length(city) > 60
UNION ALL
SELECT 'menu_items' AS table_name, 'menu_title' AS column_name, CAST(item_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM menu_items WHERE length(menu_title) > 80
UNION ALL
SELECT 'menu_items' AS table_name, 'name' AS column_name, CAST(item_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM menu_items WHERE length(name) > 120
UNION ALL
SELECT 'menu_items' AS table_name, 'description' AS column_name, CAST(item_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM menu_items WHERE length(description) > 255
UNION ALL
SELECT 'couriers' AS table_name, 'license_no' AS column_name, CAST(courier_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM couriers WHERE length(license_no) > 40
UNION ALL
SELECT 'reviews' AS table_name, 'comments' AS column_name, CAST(review_id AS VARCHAR) AS row_key, 'too_long' AS rule FROM reviews WHERE length(comments) > 255
UNION ALL
SELECT 'customer_accounts' AS table_name, 'preferences_json' AS column_name, CAST(customer_id AS VARCHAR) AS row_key, 'bad_json' AS rule FROM customer_accounts WHERE preferences_json IS NOT NULL AND NOT json_valid(preferences_json)
UNION ALL
SELECT 'restaurants' AS table_name, 'hours_json' AS column_name, CAST(restaurant_id AS VARCHAR) AS row_key, 'bad_json' AS rule FROM restaurants WHERE hours_json IS NOT NULL AND NOT json_valid(hours_json)
UNION ALL
SELECT 'menu_items' AS table_name, 'allergens_json' AS column_name, CAST(item_id AS VARCHAR) AS row_key, 'bad_json' AS rule FROM menu_items WHERE allergens_json IS NOT NULL AND NOT json_valid(allergens_json)
UNION ALL
SELECT 'payments' AS table_name, 'transaction_json' AS column_name, CAST(payment_id AS VARCHAR) AS row_key, 'bad_json' AS rule FROM payments WHERE transaction_json IS NOT NULL AND NOT json_valid(transaction_json)
UNION ALL
SELECT 'reviews' AS table_name, 'sentiment_json' AS column_name, CAST(review_id AS VARCHAR) AS row_key, 'bad_json' AS rule FROM reviews WHERE sentiment_json IS NOT NULL AND NOT json_valid(sentiment_json)
