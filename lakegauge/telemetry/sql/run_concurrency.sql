WITH used AS (
    SELECT execution_id, launch_time, finish_time,
           greatest(launch_time - max(finish_time) OVER (
               PARTITION BY execution_id ORDER BY launch_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS idle_before
    FROM task_history WHERE finish_time > launch_time
),
crowds AS (
    SELECT *, (SELECT count(*) FROM used AS other WHERE other.execution_id = used.execution_id
                 AND other.launch_time <= used.launch_time AND used.launch_time < other.finish_time) AS running
    FROM used
)
SELECT execution_id, max(finish_time) - min(launch_time) AS elapsed_ms, (elapsed_ms - sum(idle_before))::BIGINT AS busy_ms,
       sum(idle_before)::BIGINT AS idle_ms, max(idle_before) AS longest_idle_ms, max(running) AS peak_tasks,
       sum(finish_time - launch_time) / busy_ms AS mean_tasks
FROM crowds GROUP BY execution_id
