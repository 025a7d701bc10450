WITH
-- include telemetry/sql/stage_samples.sql
SELECT host, count(*) AS tasks, count(*) FILTER (NOT successful) AS unsuccessful_tasks,
       unsuccessful_tasks / tasks AS failure_rate, count(*) FILTER (task_locality IN (3, 4)) / tasks AS non_local_share,
       if(sum(median_duration) FILTER (successful) > 0,
          sum(duration) FILTER (successful) / sum(median_duration) FILTER (successful), NULL) AS slowdown
FROM task_history LEFT JOIN stages USING (execution_id, stage_id)
GROUP BY host
