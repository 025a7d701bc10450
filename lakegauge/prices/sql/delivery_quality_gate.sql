WITH copied AS (
    SELECT *, if(collected_on IS NULL AND product_id IS NULL AND store IS NULL, NULL,
                 count(*) OVER (PARTITION BY delivery_id, collected_on, product_id, store)) AS copies
    FROM prices
)
SELECT delivery_id, count(*) AS row_count,
       concat_ws(',',
           if(count(collected_on) < count(*), '1', NULL),
           if(count(product_id) < count(*), '2', NULL),
           if(count(store) < count(*), '3', NULL),
           if(max(copies) IS DISTINCT FROM 1, '4', NULL),
           if(100 * count(product_id) < 95 * count(*), '5', NULL),
           if(bool_or(price < 0), '6', NULL)) AS failed_constraints,
       if(failed_constraints = '', 'Success', 'Error') AS check_status,
       if(failed_constraints = '', row_count, 0) AS published_rows
FROM copied GROUP BY delivery_id
