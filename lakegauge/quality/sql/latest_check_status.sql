WITH runs AS (
    SELECT subject_table, check_name, execution_id, max(execution_ts) AS execution_ts,
           count(DISTINCT constraint_name) FILTER (constraint_status <> 'Success') AS failed_constraints
    FROM check_history GROUP BY ALL
)
SELECT subject_table, check_name, count(*) OVER same_check AS runs, execution_id, execution_ts, failed_constraints,
       max(execution_ts) FILTER (failed_constraints = 0) OVER same_check AS last_pass_ts
FROM runs
WINDOW same_check AS (PARTITION BY subject_table, check_name)
QUALIFY row_number() OVER (PARTITION BY subject_table, check_name ORDER BY execution_ts DESC, execution_id DESC) = 1
