WITH
-- include telemetry/sql/log_events.sql
SELECT app_id, stage_lines.line_no, coalesce(job_id, -1) AS job_id, job_group, stage_id, stage_attempt, stage_name,
       coalesce(submitted, completed) AS submission_time, completed AS completion_time,
       completed - coalesce(submitted, completed) AS stage_duration, num_tasks,
       coalesce(sum(executor_run_time), 0)::BIGINT AS executor_run_time,
       coalesce(sum(executor_cpu_time), 0)::BIGINT AS executor_cpu_time,
       coalesce(sum(executor_deserialize_time), 0)::BIGINT AS executor_deserialize_time,
       coalesce(sum(executor_deserialize_cpu_time), 0)::BIGINT AS executor_deserialize_cpu_time,
       coalesce(sum(result_serialization_time), 0)::BIGINT AS result_serialization_time,
       coalesce(sum(jvm_gc_time), 0)::BIGINT AS jvm_gc_time,
       coalesce(sum(result_size), 0)::BIGINT AS result_size,
       coalesce(sum(disk_bytes_spilled), 0)::BIGINT AS disk_bytes_spilled,
       coalesce(sum(memory_bytes_spilled), 0)::BIGINT AS memory_bytes_spilled,
       coalesce(sum(peak_execution_memory), 0)::BIGINT AS peak_execution_memory,
       coalesce(sum(records_read), 0)::BIGINT AS records_read,
       coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read,
       coalesce(sum(records_written), 0)::BIGINT AS records_written,
       coalesce(sum(bytes_written), 0)::BIGINT AS bytes_written,
       coalesce(sum(shuffle_fetch_wait_time), 0)::BIGINT AS shuffle_fetch_wait_time,
       coalesce(sum(shuffle_total_bytes_read), 0)::BIGINT AS shuffle_total_bytes_read,
       coalesce(sum(shuffle_total_blocks_fetched), 0)::BIGINT AS shuffle_total_blocks_fetched,
       coalesce(sum(shuffle_local_blocks_fetched), 0)::BIGINT AS shuffle_local_blocks_fetched,
       coalesce(sum(shuffle_remote_blocks_fetched), 0)::BIGINT AS shuffle_remote_blocks_fetched,
       coalesce(sum(shuffle_local_bytes_read), 0)::BIGINT AS shuffle_local_bytes_read,
       coalesce(sum(shuffle_remote_bytes_read), 0)::BIGINT AS shuffle_remote_bytes_read,
       coalesce(sum(shuffle_remote_bytes_read_to_disk), 0)::BIGINT AS shuffle_remote_bytes_read_to_disk,
       coalesce(sum(shuffle_records_read), 0)::BIGINT AS shuffle_records_read,
       coalesce(sum(shuffle_write_time), 0)::BIGINT AS shuffle_write_time,
       coalesce(sum(shuffle_bytes_written), 0)::BIGINT AS shuffle_bytes_written,
       coalesce(sum(shuffle_records_written), 0)::BIGINT AS shuffle_records_written
FROM stage_lines
LEFT JOIN stage_owners USING (app_id, stage_id)
LEFT JOIN task_ends USING (app_id, stage_id, stage_attempt)
WHERE is_end
GROUP BY ALL
