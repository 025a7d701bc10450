WITH
-- include telemetry/sql/log_events.sql
, marks AS (
    SELECT DISTINCT ON (app_id, sql_id, kind) app_id, (j ->> '/executionId')::BIGINT AS sql_id, kind,
           j ->> '/description' AS description, (j ->> '/time')::BIGINT AS at_ms
    FROM log_events WHERE kind IN ('SQLExecutionStart', 'SQLExecutionEnd') ORDER BY line_no
)
SELECT app_id, sql_id, starts.description, ends.at_ms - starts.at_ms AS duration_ms, count(line_no) AS tasks,
       coalesce(sum(executor_run_time), 0)::BIGINT AS executor_run_time,
       coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read,
       coalesce(sum(shuffle_bytes_written), 0)::BIGINT AS shuffle_bytes_written,
       coalesce(sum(disk_bytes_spilled), 0)::BIGINT AS disk_bytes_spilled
FROM (FROM marks WHERE kind = 'SQLExecutionStart') AS starts
LEFT JOIN (FROM marks WHERE kind = 'SQLExecutionEnd') AS ends USING (app_id, sql_id)
LEFT JOIN (FROM task_ends JOIN stage_owners USING (app_id, stage_id)) USING (app_id, sql_id)
GROUP BY ALL
