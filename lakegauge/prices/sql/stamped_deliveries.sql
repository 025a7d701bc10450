SELECT delivery_id, count(*) AS row_count, 'teste' AS subject_table, DATE '2025-07-01' AS execution_date,
       'run-1' AS execution_id, TIMESTAMP '2025-07-01 00:00:00' AS execution_ts
FROM prices GROUP BY delivery_id
