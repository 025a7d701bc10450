WITH subjects (subject_table, copies, has_required, amount) AS (
    SELECT 'orders', count(*) OVER (PARTITION BY o_orderkey), o_custkey IS NOT NULL, o_totalprice FROM orders
    UNION ALL
    SELECT 'lineitem', count(*) OVER (PARTITION BY l_orderkey, l_linenumber), l_partkey IS NOT NULL, l_extendedprice FROM lineitem
    UNION ALL
    SELECT 'customer', count(*) OVER (PARTITION BY c_custkey), c_name IS NOT NULL, c_acctbal FROM customer
    UNION ALL
    SELECT 'events', count(*) OVER (PARTITION BY event_id), user_id IS NOT NULL, value FROM events
),
shares AS (
    SELECT subject_table,
           count(*) FILTER (copies = 1) / nullif(count(copies), 0) AS "Uniqueness",
           count(*) FILTER (has_required) / nullif(count(copies), 0) AS "Completeness",
           count(*) FILTER (amount IS NULL OR amount >= 0) / nullif(count(copies), 0) AS "NonNegative"
    FROM (VALUES ('orders'), ('lineitem'), ('customer'), ('events')) AS names (subject_table)
    LEFT JOIN subjects USING (subject_table)
    GROUP BY subject_table
)
SELECT subject_table, metric_name, metric_value, if(metric_value = 1, 'Success', 'Failure') AS constraint_status,
       if(bool_and((metric_value = 1) IS TRUE) OVER (PARTITION BY subject_table), 'Success', 'Warning') AS check_status
FROM shares UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN ("Uniqueness", "Completeness", "NonNegative"))
