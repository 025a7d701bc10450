WITH used AS (FROM prices WHERE product_id IS NOT NULL AND isfinite(price) AND price > 0),
medians AS (SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price FROM used GROUP BY product_id)
SELECT collected_on, product_id, store, price, delivery_id, median_price, if(price > median_price, 'high', 'low') AS direction
FROM used JOIN medians USING (product_id)
WHERE price > 8 * median_price OR median_price > 8 * price
