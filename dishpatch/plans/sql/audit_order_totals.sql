-- Orders whose stored money columns differ from those recomputed from lines.
WITH s AS (SELECT order_id, sum(line_total) AS st FROM order_lines GROUP BY order_id),
c AS (
  SELECT o.order_id, o.subtotal AS stored_subtotal,
         coalesce(s.st, 0)::DECIMAL(10,2) AS computed_subtotal,
         o.tax AS stored_tax,
         round(coalesce(s.st, 0)::DECIMAL(10,2) * 0.13, 2)::DECIMAL(10,2) AS computed_tax,
         o.total AS stored_total,
         round(coalesce(s.st, 0)::DECIMAL(10,2) * 1.13 + o.delivery_fee, 2)::DECIMAL(10,2) AS computed_total
  FROM food_orders o LEFT JOIN s ON s.order_id = o.order_id)
SELECT * FROM c
WHERE stored_subtotal IS DISTINCT FROM computed_subtotal
   OR stored_tax IS DISTINCT FROM computed_tax
   OR stored_total IS DISTINCT FROM computed_total
