WITH runs AS (
    SELECT subject_table, execution_id, min(submission_time) AS start_ms,
           sum(executor_run_time)::BIGINT AS executor_run_time, sum(bytes_read)::BIGINT AS bytes_read
    FROM (SELECT DISTINCT * FROM stage_history) GROUP BY ALL
)
SELECT *, (count(*) OVER baseline)::INTEGER AS baseline_runs,
       list_sort(list(executor_run_time) OVER baseline)[(baseline_runs + 1) // 2] AS baseline_time,
       list_sort(list(bytes_read) OVER baseline)[(baseline_runs + 1) // 2] AS baseline_bytes,
       baseline_runs >= 3 AND 2 * executor_run_time > 3 * baseline_time AS regressed
FROM runs
WINDOW baseline AS (PARTITION BY subject_table ORDER BY start_ms, execution_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
