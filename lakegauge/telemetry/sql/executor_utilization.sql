WITH
-- include telemetry/sql/log_events.sql
, marks AS (
    SELECT DISTINCT ON (app_id, executor_id, kind) app_id, j ->> '/Executor ID' AS executor_id, kind,
           j ->> '/Executor Info/Host' AS host, (j ->> '/Executor Info/Total Cores')::INTEGER AS cores,
           (j ->> '/Timestamp')::BIGINT AS at_ms
    FROM log_events WHERE kind IN ('ExecutorAdded', 'ExecutorRemoved') ORDER BY line_no
),
executors AS (
    SELECT app_id, executor_id, host, cores, at_ms AS added_ms,
           coalesce(
               (SELECT at_ms FROM marks WHERE kind = 'ExecutorRemoved' AND app_id = added.app_id AND executor_id = added.executor_id),
               (SELECT max((j ->> '/Timestamp')::BIGINT) FROM log_events WHERE kind = 'ApplicationEnd' AND app_id = added.app_id),
               (SELECT max(finish_time) FROM task_ends WHERE app_id = added.app_id),
               at_ms) AS ended_ms
    FROM marks AS added WHERE kind = 'ExecutorAdded'
),
used AS (
    SELECT app_id, executor_id, count(*) AS n, sum(greatest(finish_time - launch_time, 0))::BIGINT AS ms FROM task_ends GROUP BY ALL
)
SELECT executors.*, greatest(cores * (ended_ms - added_ms), 0) AS core_ms, coalesce(n, 0) AS tasks,
       coalesce(ms, 0) AS busy_ms, busy_ms / nullif(core_ms, 0) AS utilization
FROM executors LEFT JOIN used USING (app_id, executor_id)
