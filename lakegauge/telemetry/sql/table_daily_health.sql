WITH quality AS (
    SELECT subject_table, execution_ts::DATE AS report_day, count(DISTINCT execution_id) AS quality_runs,
           count(DISTINCT execution_id) FILTER (constraint_status <> 'Success') AS failed_quality_runs
    FROM check_history GROUP BY ALL
),
cost AS (
    SELECT subject_table, execution_date AS report_day, count(DISTINCT execution_id) AS measured_runs, count(*) AS tasks,
           count(*) FILTER (NOT successful) AS unsuccessful_tasks, sum(executor_run_time)::BIGINT AS executor_run_time,
           sum(records_written)::BIGINT AS records_written
    FROM task_history GROUP BY ALL
)
SELECT subject_table, report_day, coalesce(COLUMNS(* EXCLUDE (subject_table, report_day)), 0)
FROM quality FULL JOIN cost USING (subject_table, report_day)
