WITH tasks AS (
    SELECT subject_table, sum(greatest(duration, 0)) FILTER (speculative) AS copy_ms,
           first(speculative ORDER BY finish_time, speculative) FILTER (successful) IS TRUE AS copy_won
    FROM task_history
    GROUP BY subject_table, execution_id, stage_id, task_index
    HAVING bool_or(speculative)
)
SELECT subject_table, count(*) AS speculated_tasks, count(*) FILTER (copy_won) AS won_by_copy,
       won_by_copy / speculated_tasks AS win_rate, sum(copy_ms)::BIGINT AS copy_ms,
       coalesce(sum(tasks.copy_ms) FILTER (NOT copy_won), 0)::BIGINT AS futile_ms
FROM tasks GROUP BY subject_table
