WITH so_far AS (
    FROM (SELECT DISTINCT received_at::DATE AS arrival_day FROM prices) JOIN prices ON received_at::DATE <= arrival_day
),
copied AS (
    SELECT *, if(collected_on IS NULL AND product_id IS NULL AND store IS NULL, NULL,
                 count(*) OVER (PARTITION BY arrival_day, collected_on, product_id, store)) AS copies
    FROM so_far
)
SELECT arrival_day, count(*) AS row_count, count(collected_on) / count(*) AS date_completeness,
       count(product_id) / count(*) AS product_completeness, count(store) / count(*) AS store_completeness,
       count(DISTINCT product_id) / nullif(count(product_id), 0) AS product_distinctness,
       count(*) FILTER (copies = 1) / nullif(count(copies), 0) AS key_uniqueness,
       count(*) FILTER (store = 'ARMAZEM_VELUNDO_70001') / count(*) AS store_compliance, max(price) AS max_price
FROM copied GROUP BY arrival_day
