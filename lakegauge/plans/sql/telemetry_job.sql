WITH
-- include telemetry/sql/log_events.sql
, measured AS (FROM stage_owners WHERE job_group = 'measured'),
tasks AS (
    SELECT app_id, count(*) AS n, max(finish_time) - min(launch_time) AS elapsed, sum(executor_run_time)::BIGINT AS run_time
    FROM task_ends JOIN measured USING (app_id, stage_id) GROUP BY app_id
),
stages AS (
    SELECT app_id, count(*) AS n, max(completed) - min(coalesce(submitted, completed)) AS elapsed
    FROM stage_lines JOIN measured USING (app_id, stage_id) WHERE is_end GROUP BY app_id
)
SELECT app_id AS execution_id, coalesce(tasks.n, 0) AS num_tasks, tasks.elapsed AS task_elapsed_time,
       run_time AS executor_run_time, coalesce(stages.n, 0) AS num_stages, stages.elapsed AS stage_elapsed_time
FROM (SELECT DISTINCT app_id FROM event_log) LEFT JOIN tasks USING (app_id) LEFT JOIN stages USING (app_id)
