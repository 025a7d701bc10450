SELECT collected_on, count(*) AS row_count, count(*) FILTER (received_at::DATE > collected_on) AS late_rows,
       count(product_id) / count(*) AS product_completeness, count(store) / count(*) AS store_completeness,
       count(*) FILTER (store = 'ARMAZEM_VELUNDO_70001') / count(*) AS store_compliance,
       count(*) FILTER (price IS NULL OR price >= 0) / count(*) AS non_negative_share, max(price) AS max_price
FROM prices GROUP BY collected_on
