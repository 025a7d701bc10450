WITH copied AS (
    SELECT *, if(collected_on IS NULL AND product_id IS NULL AND store IS NULL, NULL,
                 count(*) OVER (PARTITION BY collected_on, product_id, store)) AS copies
    FROM prices
)
SELECT * EXCLUDE (copies), collected_on IS NULL OR product_id IS NULL OR store IS NULL AS missing_key,
       (copies > 1) IS TRUE AS repeated_key, (price < 0) IS TRUE AS negative_price
FROM copied WHERE missing_key OR repeated_key OR negative_price
