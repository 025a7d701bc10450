WITH
-- include telemetry/sql/stage_samples.sql
SELECT execution_id, stage_id, task_index, host, duration, median_duration, input_bytes,
       input_bytes > 3 * median_input AS data_skew
FROM successes JOIN stages USING (execution_id, stage_id)
WHERE n >= 4 AND median_duration > 0 AND duration > 3 * median_duration
