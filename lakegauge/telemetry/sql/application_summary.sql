WITH
-- include telemetry/sql/log_events.sql
SELECT app_id,
       first(j ->> '/App Name' ORDER BY line_no) FILTER (kind = 'ApplicationStart') AS app_name,
       first(j ->> '/User' ORDER BY line_no) FILTER (kind = 'ApplicationStart') AS user_name,
       (first(j ->> '/Timestamp' ORDER BY line_no) FILTER (kind = 'ApplicationStart'))::BIGINT AS start_ms,
       (first(j ->> '/Timestamp' ORDER BY line_no) FILTER (kind = 'ApplicationEnd'))::BIGINT AS end_ms,
       end_ms - start_ms AS duration_ms,
       count(*) FILTER (kind = 'ApplicationEnd') > 0 AS completed,
       count(*) FILTER (kind = 'JobStart') AS jobs,
       count(*) FILTER (kind = 'JobEnd' AND (j ->> '/Job Result/Result') IS DISTINCT FROM 'JobSucceeded') AS failed_jobs,
       count(*) FILTER (kind = 'StageCompleted') AS stage_attempts,
       count(successful) AS tasks,
       count(*) FILTER (NOT successful) AS unsuccessful_tasks,
       coalesce(sum(executor_run_time), 0)::BIGINT AS executor_run_time
FROM (SELECT DISTINCT app_id FROM event_log)
LEFT JOIN log_events USING (app_id)
LEFT JOIN task_ends USING (app_id, line_no)
GROUP BY app_id
