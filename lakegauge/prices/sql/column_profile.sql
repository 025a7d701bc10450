WITH cells (column_name, value, number, length) AS (
    SELECT 'collected_on', collected_on::VARCHAR, NULL::DOUBLE, NULL::INTEGER FROM prices
    UNION ALL SELECT 'product_id', product_id::VARCHAR, product_id, NULL FROM prices
    UNION ALL SELECT 'product_name', product_name, NULL, length(product_name) FROM prices
    UNION ALL SELECT 'store', store, NULL, length(store) FROM prices
    UNION ALL SELECT 'price', if(price = 0, 0, price)::VARCHAR, if(isfinite(price), price, NULL), NULL FROM prices
    UNION ALL SELECT 'delivery_id', delivery_id::VARCHAR, delivery_id, NULL FROM prices
    UNION ALL SELECT 'received_at', received_at::VARCHAR, NULL, NULL FROM prices
),
counted AS (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS copies FROM cells)
SELECT column_name, count(*) FILTER (copies = 0) AS null_count, count(DISTINCT value) AS distinct_count,
       count(*) FILTER (copies = 1) AS once_count, coalesce(max(copies), 0) AS top_count,
       min(number) AS min_number, max(number) AS max_number, favg(number) AS mean_number,
       min(length)::INTEGER AS min_length, max(length)::INTEGER AS max_length
FROM (SELECT column_name FROM (DESCRIBE prices)) LEFT JOIN counted USING (column_name)
GROUP BY column_name
