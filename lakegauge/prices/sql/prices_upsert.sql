SELECT collected_on, product_id, store, price, delivery_id, received_at
FROM prices
WHERE collected_on IS NOT NULL AND product_id IS NOT NULL AND store IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY collected_on, product_id, store ORDER BY received_at DESC, delivery_id DESC, price DESC NULLS LAST
) = 1
