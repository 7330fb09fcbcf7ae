-- Restaurants' rating: round(mean rating, 2) over all reviews, else as stored.
WITH a AS (
  SELECT restaurant_id, sum(rating)::BIGINT AS s, count(*)::BIGINT AS n
  FROM reviews GROUP BY restaurant_id)
SELECT r.restaurant_id,
       CASE WHEN a.n IS NULL THEN r.rating_avg
            ELSE ((sign(a.s) * ((abs(a.s) * 200 + a.n) // (2 * a.n)))::DECIMAL(38,0) / 100)::DECIMAL(3,2)
       END AS rating_avg
FROM restaurants r LEFT JOIN a ON a.restaurant_id = r.restaurant_id
