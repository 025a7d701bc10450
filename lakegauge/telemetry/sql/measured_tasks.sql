-- include telemetry/sql/task_metrics.sql
WHERE job_group = 'measured'
