WITH ids AS (
    SELECT 'check_results' AS table_name, 0 AS job_id, 0 AS stage_id FROM check_history
    UNION ALL SELECT 'task_metrics', job_id, stage_id FROM task_history
    UNION ALL SELECT 'stg_metrics', job_id, stage_id FROM stage_history
),
judged AS (
    SELECT table_name, job_id BETWEEN -2147483648 AND 2147483647 AND stage_id BETWEEN -2147483648 AND 2147483647 AS fits
    FROM ids
)
SELECT table_name, 'loaded' AS load_status, count(*) FILTER (fits) AS row_count, NULL::VARCHAR AS load_error,
       count(*) FILTER (NOT fits) AS rejected_rows
FROM (VALUES ('check_results'), ('task_metrics'), ('stg_metrics')) AS names (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
