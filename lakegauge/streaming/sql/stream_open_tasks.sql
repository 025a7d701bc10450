WITH
-- include telemetry/sql/log_events.sql
, starts AS (
    SELECT DISTINCT ON (app_id, task_id) app_id, (j ->> '/Task Info/Task ID')::BIGINT AS task_id,
           (j ->> '/Stage ID')::BIGINT AS stage_id, j ->> '/Task Info/Executor ID' AS executor_id,
           j ->> '/Task Info/Host' AS host, (j ->> '/Task Info/Launch Time')::BIGINT AS launch_time
    FROM log_events WHERE kind = 'TaskStart' ORDER BY line_no
)
SELECT * FROM starts ANTI JOIN task_ends USING (app_id, task_id)
