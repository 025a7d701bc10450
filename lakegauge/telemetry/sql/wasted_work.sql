WITH
-- include telemetry/sql/log_events.sql
, attempts AS (
    SELECT *, greatest(finish_time - launch_time, 0) AS task_ms,
           bool_or(successful) OVER (PARTITION BY app_id, stage_id, task_index) AS recovered
    FROM task_ends
)
SELECT end_reason, error_class, count(*) AS attempts, count(DISTINCT app_id) AS applications, count(DISTINCT host) AS hosts,
       sum(task_ms)::BIGINT AS wasted_ms, count(*) FILTER (recovered) AS recovered_attempts,
       wasted_ms / (SELECT nullif(sum(task_ms), 0) FROM attempts) AS wasted_share
FROM attempts WHERE NOT successful GROUP BY end_reason, error_class
