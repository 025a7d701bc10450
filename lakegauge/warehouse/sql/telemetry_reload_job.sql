WITH histories AS (
    SELECT 'task_metrics' AS name, * FROM task_history
    UNION ALL BY NAME
    SELECT 'stg_metrics' AS name, * FROM stage_history
),
offered AS (
    SELECT name AS table_name, execution_id, execution_ts, executor_run_time,
           job_id BETWEEN -2147483648 AND 2147483647 AND stage_id BETWEEN -2147483648 AND 2147483647 AS fits
    FROM histories
    UNION ALL
    SELECT 'agg_' || name, execution_id, execution_ts, sum(executor_run_time), true
    FROM histories GROUP BY name, subject_table, execution_date, execution_id, execution_ts
)
SELECT table_name, 'loaded' AS load_status, count(*) FILTER (fits) AS row_count,
       count(DISTINCT execution_id) FILTER (fits) AS run_count,
       coalesce(sum(executor_run_time) FILTER (fits), 0)::BIGINT AS executor_run_time,
       date_trunc('second', max(execution_ts) FILTER (fits)) AS last_execution_ts, NULL::VARCHAR AS load_error,
       count(*) FILTER (NOT fits) AS rejected_rows
FROM (VALUES ('task_metrics'), ('stg_metrics'), ('agg_task_metrics'), ('agg_stg_metrics')) AS names (table_name)
LEFT JOIN offered USING (table_name)
GROUP BY table_name
