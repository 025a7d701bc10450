WITH
-- include telemetry/sql/log_events.sql
SELECT app_id, line_no, coalesce(job_id, -1) AS job_id, job_group, stage_id, task_index, launch_time, finish_time,
       duration,
       greatest(duration - executor_run_time - executor_deserialize_time - result_serialization_time - getting_result_time, 0)
           AS scheduler_delay,
       executor_id, host,
       CASE locality WHEN 'PROCESS_LOCAL' THEN 0 WHEN 'NODE_LOCAL' THEN 1 WHEN 'NO_PREF' THEN 2
                     WHEN 'RACK_LOCAL' THEN 3 WHEN 'ANY' THEN 4 ELSE -1 END AS task_locality,
       speculative, getting_result_time, successful,
       executor_run_time, executor_cpu_time, executor_deserialize_time, executor_deserialize_cpu_time,
       result_serialization_time, jvm_gc_time, result_size, disk_bytes_spilled, memory_bytes_spilled,
       peak_execution_memory, records_read, bytes_read, records_written, bytes_written, shuffle_fetch_wait_time,
       shuffle_total_bytes_read, shuffle_total_blocks_fetched, shuffle_local_blocks_fetched,
       shuffle_remote_blocks_fetched, shuffle_local_bytes_read, shuffle_remote_bytes_read,
       shuffle_remote_bytes_read_to_disk, shuffle_records_read, shuffle_write_time, shuffle_bytes_written,
       shuffle_records_written
FROM (
    SELECT *, finish_time - launch_time AS duration, if(fetch_start > 0, finish_time - fetch_start, 0) AS getting_result_time
    FROM task_ends
)
LEFT JOIN stage_owners USING (app_id, stage_id)
