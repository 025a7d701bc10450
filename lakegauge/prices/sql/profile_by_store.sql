WITH copied AS (
    SELECT *, if(collected_on IS NULL AND product_id IS NULL AND store IS NULL, NULL,
                 count(*) OVER (PARTITION BY collected_on, product_id, store)) AS copies
    FROM prices
)
SELECT store, count(*) AS row_count, count(collected_on) / count(*) AS date_completeness,
       count(product_id) / count(*) AS product_completeness,
       count(DISTINCT product_id) / nullif(count(product_id), 0) AS product_distinctness,
       count(*) FILTER (copies = 1) / nullif(count(copies), 0) AS key_uniqueness,
       count(*) FILTER (price IS NULL OR price >= 0) / count(*) AS non_negative_share, max(price) AS max_price
FROM copied GROUP BY store
