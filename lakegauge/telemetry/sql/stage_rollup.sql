SELECT count(*) AS num_stages,
       sum(num_tasks)::BIGINT AS num_tasks,
       max(completion_time) - min(submission_time) AS elapsed_time,
       sum(stage_duration)::BIGINT AS stage_duration,
       sum(executor_run_time)::BIGINT AS executor_run_time,
       sum(executor_cpu_time)::BIGINT AS executor_cpu_time,
       sum(executor_deserialize_time)::BIGINT AS executor_deserialize_time,
       sum(executor_deserialize_cpu_time)::BIGINT AS executor_deserialize_cpu_time,
       sum(result_serialization_time)::BIGINT AS result_serialization_time,
       sum(jvm_gc_time)::BIGINT AS jvm_gc_time,
       sum(shuffle_fetch_wait_time)::BIGINT AS shuffle_fetch_wait_time,
       sum(shuffle_write_time)::BIGINT AS shuffle_write_time,
       max(result_size) AS result_size,
       sum(disk_bytes_spilled)::BIGINT AS disk_bytes_spilled,
       sum(memory_bytes_spilled)::BIGINT AS memory_bytes_spilled,
       max(peak_execution_memory) AS peak_execution_memory,
       sum(records_read)::BIGINT AS records_read,
       sum(bytes_read)::BIGINT AS bytes_read,
       sum(records_written)::BIGINT AS records_written,
       sum(bytes_written)::BIGINT AS bytes_written,
       sum(shuffle_records_read)::BIGINT AS shuffle_records_read,
       sum(shuffle_total_blocks_fetched)::BIGINT AS shuffle_total_blocks_fetched,
       sum(shuffle_local_blocks_fetched)::BIGINT AS shuffle_local_blocks_fetched,
       sum(shuffle_remote_blocks_fetched)::BIGINT AS shuffle_remote_blocks_fetched,
       sum(shuffle_total_bytes_read)::BIGINT AS shuffle_total_bytes_read,
       sum(shuffle_local_bytes_read)::BIGINT AS shuffle_local_bytes_read,
       sum(shuffle_remote_bytes_read)::BIGINT AS shuffle_remote_bytes_read,
       sum(shuffle_remote_bytes_read_to_disk)::BIGINT AS shuffle_remote_bytes_read_to_disk,
       sum(shuffle_bytes_written)::BIGINT AS shuffle_bytes_written,
       sum(shuffle_records_written)::BIGINT AS shuffle_records_written,
       subject_table, execution_date, execution_id, execution_ts
FROM stage_history GROUP BY ALL
