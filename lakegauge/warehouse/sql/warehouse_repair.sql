SELECT * REPLACE (date_trunc('second', execution_ts) AS execution_ts) FROM check_history
UNION ALL
SELECT * FROM warehouse_checks WHERE execution_id NOT IN (SELECT execution_id FROM check_history)
