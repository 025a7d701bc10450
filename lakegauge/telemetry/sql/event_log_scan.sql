WITH
-- include telemetry/sql/log_events.sql
SELECT app_id, line_no, kind AS event_kind, (j ->> '/Job ID')::BIGINT AS job_id,
       NULL::BIGINT AS stage_id, NULL::BIGINT AS stage_attempt, NULL::BIGINT AS task_id,
       (j ->> if(kind = 'JobStart', '/Submission Time', '/Completion Time'))::BIGINT AS event_ms
FROM log_events WHERE kind IN ('JobStart', 'JobEnd')
UNION ALL
SELECT app_id, line_no, if(is_end, 'StageCompleted', 'StageSubmitted'), NULL, stage_id, stage_attempt, NULL,
       if(is_end, completed, submitted)
FROM stage_lines
UNION ALL
SELECT app_id, line_no, kind, NULL, (j ->> '/Stage ID')::BIGINT, (j ->> '/Stage Attempt ID')::BIGINT,
       (j ->> '/Task Info/Task ID')::BIGINT,
       (j ->> if(kind = 'TaskStart', '/Task Info/Launch Time', '/Task Info/Finish Time'))::BIGINT
FROM log_events WHERE kind IN ('TaskStart', 'TaskEnd')
UNION ALL
SELECT app_id, line_no, 'Broken', NULL, NULL, NULL, NULL, NULL
FROM log_lines WHERE j IS NULL AND replace(line_text, ' ', '') <> ''
