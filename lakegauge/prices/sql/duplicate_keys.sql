SELECT collected_on, product_id, store, count(*) AS occurrences, count(DISTINCT delivery_id) AS deliveries,
       count(DISTINCT price) AS distinct_prices, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM prices
WHERE collected_on IS NOT NULL OR product_id IS NOT NULL OR store IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
