-- The sorted durations and inputs of each stage's successful tasks, with their medians.
successes AS (SELECT *, bytes_read + shuffle_total_bytes_read AS input_bytes FROM task_history WHERE successful),
stages AS (
    SELECT execution_id, stage_id, count(*) AS n,
           list(duration ORDER BY duration) AS durations, list(input_bytes ORDER BY input_bytes) AS inputs,
           durations[(n + 1) // 2] AS median_duration, inputs[(n + 1) // 2] AS median_input
    FROM successes GROUP BY execution_id, stage_id
)
