WITH
-- include telemetry/sql/log_events.sql
, starts AS (SELECT DISTINCT ON (app_id, job_id) * FROM job_starts ORDER BY line_no),
ends AS (
    SELECT DISTINCT ON (app_id, job_id) app_id, (j ->> '/Job ID')::BIGINT AS job_id,
           (j ->> '/Completion Time')::BIGINT AS completion_ms,
           if((j ->> '/Job Result/Result') = 'JobSucceeded', 'succeeded', 'failed') AS outcome
    FROM log_events WHERE kind = 'JobEnd' ORDER BY line_no
),
stages AS (
    SELECT app_id, job_id, count(DISTINCT stage_id) AS listed, count(DISTINCT stage_id) FILTER (is_end) AS ended,
           count(DISTINCT stage_id) FILTER (failed) AS broke
    FROM (SELECT app_id, job_id, unnest(stage_ids) AS stage_id FROM starts) LEFT JOIN stage_lines USING (app_id, stage_id)
    GROUP BY app_id, job_id
)
SELECT app_id, job_id, job_group, submission_ms, completion_ms, completion_ms - submission_ms AS duration_ms,
       coalesce(outcome, 'unfinished') AS job_status, coalesce(listed, 0) AS listed_stages,
       coalesce(ended, 0) AS ended_stages, coalesce(broke, 0) AS failed_stages
FROM starts LEFT JOIN stages USING (app_id, job_id) FULL JOIN ends USING (app_id, job_id)
