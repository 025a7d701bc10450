WITH runs AS (
    SELECT subject_table, check_name, constraint_name, execution_id, max(execution_ts) AS run_ts,
           bool_or(constraint_status <> 'Success') AS failed
    FROM check_history GROUP BY ALL
),
ordered AS (
    SELECT *, row_number() OVER in_time AS place, lead(run_ts) OVER in_time AS next_ts
    FROM runs WINDOW in_time AS (PARTITION BY subject_table, check_name, constraint_name ORDER BY run_ts, execution_id)
),
failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY subject_table, check_name, constraint_name ORDER BY place) AS series
    FROM ordered WHERE failed
)
SELECT subject_table, check_name, constraint_name, first(execution_id ORDER BY place) AS first_execution_id,
       min(run_ts) AS started_ts, max(run_ts) AS last_failed_ts, count(*) AS failed_runs,
       last(next_ts ORDER BY place) AS recovered_ts
FROM failures GROUP BY subject_table, check_name, constraint_name, series
