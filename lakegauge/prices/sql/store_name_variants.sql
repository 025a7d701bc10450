SELECT store, count(*) AS row_count, first(store) OVER by_use AS usual_value, first(count(*)) OVER by_use AS usual_rows
FROM prices WHERE store IS NOT NULL GROUP BY store
WINDOW by_use AS (PARTITION BY lower(nfc_normalize(trim(store, ' '))) ORDER BY count(*) DESC, store)
QUALIFY store <> usual_value
