WITH
-- include prices/sql/csv_records.sql
,
-- include prices/sql/price_metrics.sql
SELECT constraint_no, metric_value, 'Exemple Check' AS check_name, 'Warning' AS check_level,
       if(bool_and(passed) OVER (), 'Success', 'Warning') AS check_status,
       constraint_name, if(passed, 'Success', 'Failure') AS constraint_status,
       CASE WHEN passed THEN ''
            WHEN metric_value IS NULL THEN 'Value null: there are no rows to measure, or the columns are missing or unfit'
            ELSE 'Value ' || metric_value || ' does not meet the requirement' END AS constraint_message,
       'run-1' AS execution_id, TIMESTAMP '2025-07-01 00:00:00' AS execution_ts, 'teste' AS subject_table
FROM judged
