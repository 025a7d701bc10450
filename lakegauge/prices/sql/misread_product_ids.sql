SELECT product_name, product_id, count(*) AS row_count, count(DISTINCT store) AS stores,
       first(product_id) OVER by_use AS usual_value, first(count(*)) OVER by_use AS usual_rows,
       CASE WHEN product_id = 0 THEN 'placeholder' WHEN stores >= 3 THEN 'shared_name' ELSE 'misread' END AS finding
FROM prices WHERE product_name IS NOT NULL AND product_id IS NOT NULL GROUP BY product_name, product_id
WINDOW by_use AS (PARTITION BY product_name ORDER BY count(*) DESC, product_id)
QUALIFY product_id <> usual_value
