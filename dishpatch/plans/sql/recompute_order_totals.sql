-- Every order's money columns recomputed from all of its line rows.
WITH s AS (SELECT order_id, sum(line_total) AS st FROM order_lines GROUP BY order_id)
SELECT o.order_id,
       coalesce(s.st, 0)::DECIMAL(10,2) AS subtotal,
       round(coalesce(s.st, 0)::DECIMAL(10,2) * 0.13, 2)::DECIMAL(10,2) AS tax,
       o.delivery_fee,
       round(coalesce(s.st, 0)::DECIMAL(10,2) * 1.13 + o.delivery_fee, 2)::DECIMAL(10,2) AS total
FROM food_orders o LEFT JOIN s ON s.order_id = o.order_id
