-- The quality metrics of the relation `records`, and the six constraints of the price check on them.
price_keys AS (
    SELECT count(*) AS n FROM records
    WHERE collected_on IS NOT NULL OR product_id IS NOT NULL OR store IS NOT NULL
    GROUP BY collected_on, product_id, store
),
measured AS (
    SELECT count(*)::DOUBLE AS size,
           count(collected_on) / nullif(count(*), 0) AS dates,
           count(product_id) / nullif(count(*), 0) AS products,
           count(store) / nullif(count(*), 0) AS stores,
           count(DISTINCT product_id) / nullif(count(product_id), 0) AS distinctness,
           (SELECT count(*) FILTER (n = 1) / sum(n) FROM price_keys) AS uniqueness,
           count(*) FILTER (store = 'ARMAZEM_VELUNDO_70001') / nullif(count(*), 0) AS compliance,
           count(*) FILTER (price IS NULL OR price >= 0) / nullif(count(*), 0) AS non_negative,
           max(price) AS dearest
    FROM records
),
profile (entity, metric_instance, metric_name, metric_value) AS (
    SELECT 'Dataset', '*', 'Size', size FROM measured
    UNION ALL SELECT 'Column', 'collected_on', 'Completeness', dates FROM measured
    UNION ALL SELECT 'Column', 'product_id', 'Completeness', products FROM measured
    UNION ALL SELECT 'Column', 'store', 'Completeness', stores FROM measured
    UNION ALL SELECT 'Column', 'product_id', 'Distinctness', distinctness FROM measured
    UNION ALL SELECT 'Multicolumn', 'collected_on,product_id,store', 'Uniqueness', uniqueness FROM measured
    UNION ALL SELECT 'Column', 'store', 'Compliance', compliance FROM measured
    UNION ALL SELECT 'Column', 'price', 'Maximum', dearest FROM measured
),
judged (constraint_no, constraint_name, metric_value, passed) AS (
    SELECT 1, 'Completeness(collected_on)', dates, (dates = 1) IS TRUE FROM measured
    UNION ALL SELECT 2, 'Completeness(product_id)', products, (products = 1) IS TRUE FROM measured
    UNION ALL SELECT 3, 'Completeness(store)', stores, (stores = 1) IS TRUE FROM measured
    UNION ALL SELECT 4, 'Uniqueness(collected_on,product_id,store)', uniqueness, (uniqueness = 1) IS TRUE FROM measured
    UNION ALL SELECT 5, 'Completeness(product_id)', products, (products >= 0.95::DOUBLE) IS TRUE FROM measured
    UNION ALL SELECT 6, 'NonNegative(price)', non_negative, (non_negative = 1) IS TRUE FROM measured
)
