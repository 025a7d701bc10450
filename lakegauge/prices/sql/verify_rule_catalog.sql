WITH cells AS (
    SELECT MAP {'collected_on': collected_on::VARCHAR, 'product_id': product_id::VARCHAR, 'product_name': product_name,
                'store': store, 'price': if(price = 0, 0, price)::VARCHAR, 'delivery_id': delivery_id::VARCHAR,
                'received_at': received_at::VARCHAR} AS cell
    FROM prices
),
known_rules AS (
    FROM quality_rules
    WHERE len(column_names) > 0 AND len(column_names) = len([name FOR name IN column_names IF name IN
        ('collected_on', 'product_id', 'product_name', 'store', 'price', 'delivery_id', 'received_at')])
),
frequencies AS (
    SELECT column_names, [cell[name] FOR name IN column_names] AS key, count(*) AS n
    FROM (SELECT DISTINCT column_names FROM known_rules), cells GROUP BY 1, 2
),
measured AS (
    SELECT rule_id, CASE
        WHEN metric_name = 'Distinctness' THEN count(*) FILTER (list_count(key) > 0) / sum(n) FILTER (list_count(key) > 0)
        WHEN metric_name = 'Uniqueness'
            THEN count(*) FILTER (list_count(key) > 0 AND n = 1) / sum(n) FILTER (list_count(key) > 0)
        WHEN len(column_names) <> 1 THEN NULL
        WHEN metric_name = 'Completeness' THEN sum(if(key[1] IS NULL, 0, n)) / sum(n)
        WHEN metric_name = 'ContainedIn' AND column_names[1] IN ('product_name', 'store')
            THEN sum(if(key[1] IS NOT NULL AND list_contains(allowed_values, key[1]), n, 0)) / sum(n)
        WHEN column_names[1] NOT IN ('product_id', 'price', 'delivery_id') THEN NULL
        WHEN metric_name = 'NonNegative' THEN sum(if(try_cast(key[1] AS DOUBLE) < 0, 0, n)) / sum(n)
        WHEN metric_name = 'Maximum' THEN max(try_cast(key[1] AS DOUBLE)) END AS value
    FROM known_rules JOIN frequencies USING (column_names)
    GROUP BY rule_id, metric_name, column_names
),
valued AS (
    SELECT *, if(metric_name = 'Size', (SELECT count(*) FROM prices), value)::DOUBLE AS metric_value
    FROM quality_rules LEFT JOIN measured USING (rule_id)
),
judged AS (
    SELECT *, metric_value IS NOT NULL AND (metric_value >= min_value) IS NOT FALSE
              AND (metric_value <= max_value) IS NOT FALSE AS passed
    FROM valued
)
SELECT rule_id, check_name, check_level,
       if(bool_and(passed) OVER (PARTITION BY check_name, check_level), 'Success', check_level) AS check_status,
       metric_value, if(passed, 'Success', 'Failure') AS constraint_status
FROM judged
