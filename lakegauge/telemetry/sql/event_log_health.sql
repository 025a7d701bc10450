WITH scanned AS (
-- include telemetry/sql/event_log_scan.sql
),
starts AS (
    SELECT app_id, job_id, stage_id, stage_attempt, task_id FROM scanned
    WHERE event_kind IN ('JobStart', 'StageSubmitted', 'TaskStart')
),
ends AS (
    SELECT app_id, job_id, stage_id, stage_attempt, task_id FROM scanned
    WHERE event_kind IN ('JobEnd', 'StageCompleted', 'TaskEnd')
)
SELECT app_id, count(DISTINCT line_no) AS lines, count(*) - count(DISTINCT line_no) AS repeated_lines,
       (SELECT count(*) FROM scanned WHERE app_id = event_log.app_id AND event_kind = 'Broken') AS broken_lines,
       (SELECT count(*) FROM (FROM ends EXCEPT FROM starts) WHERE app_id = event_log.app_id) AS missing_starts,
       (SELECT count(*) FROM (FROM starts EXCEPT FROM ends) WHERE app_id = event_log.app_id) AS missing_ends
FROM event_log GROUP BY app_id
