SELECT (row_number() OVER (ORDER BY price DESC, collected_on NULLS LAST, product_id NULLS LAST))::INTEGER AS row_no,
       collected_on, product_id, store, price
FROM prices
WHERE store = 'ARMAZEM_VELUNDO_70001' AND price >= 10
QUALIFY row_no <= 20
