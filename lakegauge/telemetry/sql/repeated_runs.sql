SELECT subject_table, execution_id, sum(copies)::BIGINT AS stored_rows, count(*) AS distinct_rows,
       min(copies) AS whole_copies, sum((copies - 1) * executor_run_time)::BIGINT AS surplus_run_time
FROM (SELECT *, count(*) AS copies FROM task_history GROUP BY ALL)
GROUP BY subject_table, execution_id
HAVING max(copies) > 1
