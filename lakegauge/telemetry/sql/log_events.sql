-- The whole JSON lines of the event logs, each once, and the kinds of event that most reports start from.
log_lines AS (
    SELECT DISTINCT app_id, line_no, line_text,
           CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS j
    FROM event_log
),
log_events AS MATERIALIZED (
    SELECT app_id, line_no, j,
           regexp_extract(j ->> '/Event', CASE WHEN contains(j ->> '/Event', 'SQL')
               THEN '^org\.apache\.spark\.sql\.execution\.ui\.SparkListener(SQL.*)$' ELSE '^SparkListener(.*)$' END, 1) AS kind
    FROM log_lines
    WHERE j IS NOT NULL
),
job_starts AS (
    SELECT app_id, line_no, (j ->> '/Job ID')::BIGINT AS job_id, (j ->> '/Submission Time')::BIGINT AS submission_ms,
           (j -> '/Stage IDs')::BIGINT[] AS stage_ids, j ->> '/Properties/spark.jobGroup.id' AS job_group,
           try_cast(j ->> '/Properties/spark.sql.execution.id' AS BIGINT) AS sql_id
    FROM log_events WHERE kind = 'JobStart'
),
stage_owners AS (
    SELECT app_id, stage_id, job_id, job_group, sql_id
    FROM (SELECT *, unnest(stage_ids) AS stage_id FROM job_starts)
    QUALIFY row_number() OVER (PARTITION BY app_id, stage_id ORDER BY job_id, line_no) = 1
),
stage_lines AS (
    SELECT app_id, line_no, kind = 'StageCompleted' AS is_end,
           (j ->> '/Stage Info/Stage ID')::BIGINT AS stage_id,
           (j ->> '/Stage Info/Stage Attempt ID')::BIGINT AS stage_attempt,
           j ->> '/Stage Info/Stage Name' AS stage_name,
           (j ->> '/Stage Info/Number of Tasks')::INTEGER AS num_tasks,
           (j -> '/Stage Info/Parent IDs')::BIGINT[] AS parent_ids,
           (j ->> '/Stage Info/Submission Time')::BIGINT AS submitted,
           (j ->> '/Stage Info/Completion Time')::BIGINT AS completed,
           kind = 'StageCompleted' AND (j ->> '/Stage Info/Failure Reason') IS NOT NULL AS failed
    FROM log_events WHERE kind IN ('StageSubmitted', 'StageCompleted')
),
task_ends AS (
    SELECT app_id, line_no,
           (j ->> '/Stage ID')::BIGINT AS stage_id,
           (j ->> '/Stage Attempt ID')::BIGINT AS stage_attempt,
           (j ->> '/Task Info/Task ID')::BIGINT AS task_id,
           (j ->> '/Task Info/Index')::BIGINT AS task_index,
           (j ->> '/Task Info/Launch Time')::BIGINT AS launch_time,
           (j ->> '/Task Info/Finish Time')::BIGINT AS finish_time,
           (j ->> '/Task Info/Getting Result Time')::BIGINT AS fetch_start,
           j ->> '/Task Info/Executor ID' AS executor_id,
           j ->> '/Task Info/Host' AS host,
           j ->> '/Task Info/Locality' AS locality,
           (j ->> '/Task Info/Speculative')::BOOLEAN AS speculative,
           j ->> '/Task End Reason/Reason' AS end_reason,
           j ->> '/Task End Reason/Class Name' AS error_class,
           end_reason IS NOT DISTINCT FROM 'Success' AS successful,
           coalesce((j ->> '/Task Metrics/Executor Run Time')::BIGINT, 0) AS executor_run_time,
           coalesce((j ->> '/Task Metrics/Executor CPU Time')::BIGINT, 0) // 1000000 AS executor_cpu_time,
           coalesce((j ->> '/Task Metrics/Executor Deserialize Time')::BIGINT, 0) AS executor_deserialize_time,
           coalesce((j ->> '/Task Metrics/Executor Deserialize CPU Time')::BIGINT, 0) // 1000000 AS executor_deserialize_cpu_time,
           coalesce((j ->> '/Task Metrics/Result Serialization Time')::BIGINT, 0) AS result_serialization_time,
           coalesce((j ->> '/Task Metrics/JVM GC Time')::BIGINT, 0) AS jvm_gc_time,
           coalesce((j ->> '/Task Metrics/Result Size')::BIGINT, 0) AS result_size,
           coalesce((j ->> '/Task Metrics/Disk Bytes Spilled')::BIGINT, 0) AS disk_bytes_spilled,
           coalesce((j ->> '/Task Metrics/Memory Bytes Spilled')::BIGINT, 0) AS memory_bytes_spilled,
           coalesce((j ->> '/Task Metrics/Peak Execution Memory')::BIGINT, 0) AS peak_execution_memory,
           coalesce((j ->> '/Task Metrics/Input Metrics/Records Read')::BIGINT, 0) AS records_read,
           coalesce((j ->> '/Task Metrics/Input Metrics/Bytes Read')::BIGINT, 0) AS bytes_read,
           coalesce((j ->> '/Task Metrics/Output Metrics/Records Written')::BIGINT, 0) AS records_written,
           coalesce((j ->> '/Task Metrics/Output Metrics/Bytes Written')::BIGINT, 0) AS bytes_written,
           coalesce((j ->> '/Task Metrics/Shuffle Read Metrics/Fetch Wait Time')::BIGINT, 0) AS shuffle_fetch_wait_time,
           coalesce((j ->> '/Task Metrics/Shuffle Read Metrics/Local Blocks Fetched')::BIGINT, 0) AS shuffle_local_blocks_fetched,
           coalesce((j ->> '/Task Metrics/Shuffle Read Metrics/Remote Blocks Fetched')::BIGINT, 0) AS shuffle_remote_blocks_fetched,
           coalesce((j ->> '/Task Metrics/Shuffle Read Metrics/Local Bytes Read')::BIGINT, 0) AS shuffle_local_bytes_read,
           coalesce((j ->> '/Task Metrics/Shuffle Read Metrics/Remote Bytes Read')::BIGINT, 0) AS shuffle_remote_bytes_read,
           coalesce((j ->> '/Task Metrics/Shuffle Read Metrics/Remote Bytes Read To Disk')::BIGINT, 0) AS shuffle_remote_bytes_read_to_disk,
           coalesce((j ->> '/Task Metrics/Shuffle Read Metrics/Total Records Read')::BIGINT, 0) AS shuffle_records_read,
           coalesce((j ->> '/Task Metrics/Shuffle Write Metrics/Shuffle Write Time')::BIGINT, 0) // 1000000 AS shuffle_write_time,
           coalesce((j ->> '/Task Metrics/Shuffle Write Metrics/Shuffle Bytes Written')::BIGINT, 0) AS shuffle_bytes_written,
           coalesce((j ->> '/Task Metrics/Shuffle Write Metrics/Shuffle Records Written')::BIGINT, 0) AS shuffle_records_written,
           shuffle_local_bytes_read + shuffle_remote_bytes_read AS shuffle_total_bytes_read,
           shuffle_local_blocks_fetched + shuffle_remote_blocks_fetched AS shuffle_total_blocks_fetched
    FROM log_events WHERE kind = 'TaskEnd'
)
