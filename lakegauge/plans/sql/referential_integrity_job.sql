WITH links (link, child_column, parent_column) AS (
    VALUES (1, 'lineitem.l_orderkey', 'orders.o_orderkey'), (2, 'lineitem.l_partkey', 'part.p_partkey'),
           (3, 'lineitem.l_suppkey', 'supplier.s_suppkey'), (4, 'orders.o_custkey', 'customer.c_custkey'),
           (5, 'orders.o_orderkey', 'lineitem.l_orderkey')
),
children (link, value) AS (
    SELECT 1, l_orderkey FROM lineitem UNION ALL SELECT 2, l_partkey FROM lineitem
    UNION ALL SELECT 3, l_suppkey FROM lineitem UNION ALL SELECT 4, o_custkey FROM orders
    UNION ALL SELECT 5, o_orderkey FROM orders
),
parents (link, value) AS (
    SELECT 1, o_orderkey FROM orders UNION SELECT 2, p_partkey FROM part UNION SELECT 3, s_suppkey FROM supplier
    UNION SELECT 4, c_custkey FROM customer UNION SELECT 5, l_orderkey FROM lineitem
),
counted AS (
    SELECT child_column, parent_column, count(children.link) AS child_rows,
           count(children.link) - count(children.value) AS null_rows,
           count(children.value) - count(parents.value) AS orphan_rows,
           count(DISTINCT children.value) - count(DISTINCT parents.value) AS orphan_keys,
           count(parents.value) / nullif(count(children.value), 0) AS match_share
    FROM links
    LEFT JOIN children ON children.link = links.link
    LEFT JOIN parents ON parents.link = children.link AND parents.value = children.value
    GROUP BY child_column, parent_column
)
SELECT *, if(match_share = 1, 'Success', 'Failure') AS constraint_status,
       if(bool_and(coalesce(match_share = 1, false)) OVER (), 'Success', 'Warning') AS check_status
FROM counted
