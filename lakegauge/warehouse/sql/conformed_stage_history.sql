SELECT * REPLACE (
    job_id::INTEGER AS job_id, stage_id::INTEGER AS stage_id, date_trunc('second', execution_ts) AS execution_ts
)
FROM stage_history
WHERE job_id BETWEEN -2147483648 AND 2147483647 AND stage_id BETWEEN -2147483648 AND 2147483647
