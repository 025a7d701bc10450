WITH marked AS (SELECT *, received_at < TIMESTAMP '2025-06-01' AS trains FROM prices),
learned AS (
    SELECT list(price ORDER BY price)[(99 * count(*) + 99) // 100] AS price_limit FROM marked WHERE trains AND isfinite(price)
),
outcomes (rule_name, column_name, trains, met) AS (
    SELECT 'not_null', 'collected_on', trains, collected_on IS NOT NULL FROM marked
    UNION ALL SELECT 'not_null', 'product_id', trains, product_id IS NOT NULL FROM marked
    UNION ALL SELECT 'not_null', 'store', trains, store IS NOT NULL FROM marked
    UNION ALL SELECT 'not_null', 'price', trains, price IS NOT NULL FROM marked
    UNION ALL SELECT 'known_value', 'product_id', trains,
                     product_id IS NULL OR count(*) FILTER (trains) OVER (PARTITION BY product_id) >= 5 FROM marked
    UNION ALL SELECT 'known_value', 'store', trains,
                     store IS NULL OR count(*) FILTER (trains) OVER (PARTITION BY store) >= 5 FROM marked
    UNION ALL SELECT 'at_most', 'price', trains, price IS NULL OR price <= price_limit FROM marked, learned
),
rules (rule_name, column_name) AS (
    VALUES ('not_null', 'collected_on'), ('not_null', 'product_id'), ('not_null', 'store'), ('not_null', 'price'),
           ('known_value', 'product_id'), ('known_value', 'store'), ('at_most', 'price')
)
SELECT rule_name, column_name, if(rule_name = 'at_most', (FROM learned), NULL) AS upper_limit,
       (100 * count(*) FILTER (trains AND met) // nullif(count(*) FILTER (trains), 0))::INTEGER AS required_percent,
       count(*) FILTER (NOT trains AND met) / nullif(count(*) FILTER (NOT trains), 0) AS test_share,
       100 * count(*) FILTER (NOT trains AND met) >= required_percent * nullif(count(*) FILTER (NOT trains), 0) AS holds
FROM rules LEFT JOIN outcomes USING (rule_name, column_name)
GROUP BY rule_name, column_name
