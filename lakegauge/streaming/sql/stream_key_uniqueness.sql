WITH price_keys AS (
    SELECT store, count(*) AS n FROM prices
    WHERE collected_on IS NOT NULL OR product_id IS NOT NULL OR store IS NOT NULL
    GROUP BY collected_on, product_id, store
)
SELECT store, sum(n)::BIGINT AS keyed_rows, count(*) AS distinct_keys, count(*) FILTER (n = 1) AS once_keys,
       once_keys / keyed_rows AS uniqueness
FROM price_keys GROUP BY store
