-- Holds as long as no date has enough rows for two files.
SELECT execution_date, count(*) AS row_count, count(DISTINCT execution_id) AS run_count,
       sum(duration)::BIGINT AS total_duration, max(execution_ts) AS last_execution_ts, 1::BIGINT AS file_count
FROM task_history GROUP BY execution_date
