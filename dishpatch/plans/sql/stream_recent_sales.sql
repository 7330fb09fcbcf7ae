-- Orders and revenue per restaurant in the 30 dates that end with each date, where there are any.
WITH d AS (
  SELECT restaurant_id, total,
         unnest(generate_series(date_trunc('day', order_time), date_trunc('day', order_time) + INTERVAL 29 DAY,
                                INTERVAL 1 DAY))::DATE AS window_end
  FROM food_orders)
SELECT restaurant_id, window_end, count(*)::BIGINT AS orders_30, sum(total)::DECIMAL(20,2) AS revenue_30
FROM d GROUP BY restaurant_id, window_end
