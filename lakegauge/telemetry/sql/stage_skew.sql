WITH
-- include telemetry/sql/stage_samples.sql
SELECT execution_id, stage_id, n AS tasks, durations[(n + 3) // 4] AS p25_duration, median_duration,
       durations[(3 * n + 3) // 4] AS p75_duration, durations[n] AS max_duration, median_input, inputs[n] AS max_input,
       if(median_duration > 0, max_duration / median_duration, NULL) AS time_skew,
       if(median_input > 0, max_input / median_input, NULL) AS input_skew
FROM stages
