SELECT * FROM warehouse_checks
UNION ALL
SELECT * REPLACE (date_trunc('second', execution_ts) AS execution_ts) FROM check_history
WHERE execution_id NOT IN (SELECT execution_id FROM warehouse_checks)
