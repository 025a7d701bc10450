WITH
-- include telemetry/sql/log_events.sql
, lines AS (FROM stage_lines UNION ALL BY NAME FROM task_ends)
SELECT app_id, stage_id, stage_attempt, max(num_tasks) AS planned_tasks, count(successful) AS ended_tasks,
       count(*) FILTER (successful) AS successful_tasks, coalesce(sum(executor_run_time), 0)::BIGINT AS executor_run_time,
       coalesce(sum(disk_bytes_spilled), 0)::BIGINT AS disk_bytes_spilled,
       CASE WHEN bool_or(failed) THEN 'failed' WHEN bool_or(is_end) THEN 'complete' ELSE 'running' END AS stage_state
FROM lines GROUP BY app_id, stage_id, stage_attempt
