WITH tasks AS (
    SELECT execution_id, stage_id, count(*) AS n, sum(executor_run_time)::BIGINT AS ms, sum(bytes_read)::BIGINT AS bytes
    FROM task_history GROUP BY ALL
),
stages AS (
    SELECT execution_id, stage_id, count(*) AS n, sum(executor_run_time)::BIGINT AS ms, sum(bytes_read)::BIGINT AS bytes
    FROM stage_history GROUP BY ALL
)
SELECT execution_id, stage_id, coalesce(tasks.n, 0) AS task_rows, coalesce(stages.n, 0) AS stage_rows,
       coalesce(tasks.ms, 0) AS task_run_time, coalesce(stages.ms, 0) AS stage_run_time,
       coalesce(tasks.bytes, 0) AS task_bytes_read, coalesce(stages.bytes, 0) AS stage_bytes_read,
       CASE WHEN tasks.n IS NULL THEN 'no_tasks' WHEN stages.n IS NULL THEN 'no_stage'
            WHEN tasks.ms <> stages.ms OR tasks.bytes <> stages.bytes THEN 'totals_differ' END AS finding
FROM tasks FULL JOIN stages USING (execution_id, stage_id)
WHERE finding IS NOT NULL
