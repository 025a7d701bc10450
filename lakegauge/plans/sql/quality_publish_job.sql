WITH records AS (FROM prices),
-- include prices/sql/price_metrics.sql
, loaded AS (
    SELECT subject_table, execution_id, constraint_status FROM warehouse_checks
    UNION ALL
    SELECT subject_table, execution_id, constraint_status FROM check_history ANTI JOIN warehouse_checks USING (execution_id)
    UNION ALL
    SELECT 'teste', 'the new run', if(passed, 'Success', 'Failure') FROM judged
)
SELECT subject_table, count(DISTINCT execution_id) AS runs, count(*) AS result_rows,
       count(*) FILTER (constraint_status = 'Failure') AS failed_rows
FROM loaded GROUP BY subject_table
