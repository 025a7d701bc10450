"""Column definitions for the task and stage fact tables and their rollups. All times are in milliseconds."""

COUNTERS = (
    "executor_run_time",
    "executor_cpu_time",
    "executor_deserialize_time",
    "executor_deserialize_cpu_time",
    "result_serialization_time",
    "jvm_gc_time",
    "result_size",
    "disk_bytes_spilled",
    "memory_bytes_spilled",
    "peak_execution_memory",
    "records_read",
    "bytes_read",
    "records_written",
    "bytes_written",
    "shuffle_fetch_wait_time",
    "shuffle_total_bytes_read",
    "shuffle_total_blocks_fetched",
    "shuffle_local_blocks_fetched",
    "shuffle_remote_blocks_fetched",
    "shuffle_local_bytes_read",
    "shuffle_remote_bytes_read",
    "shuffle_remote_bytes_read_to_disk",
    "shuffle_records_read",
    "shuffle_write_time",
    "shuffle_bytes_written",
    "shuffle_records_written",
)

TASK_COLUMNS = {
    "job_id": "bigint",
    "job_group": "string",
    "stage_id": "bigint",
    "task_index": "bigint",
    "launch_time": "bigint",
    "finish_time": "bigint",
    "duration": "bigint",
    "scheduler_delay": "bigint",
    "executor_id": "string",
    "host": "string",
    "task_locality": "int",
    "speculative": "boolean",
    "getting_result_time": "bigint",
    "successful": "boolean",
    **dict.fromkeys(COUNTERS, "bigint"),
}

STAGE_COLUMNS = {
    "job_id": "bigint",
    "job_group": "string",
    "stage_id": "bigint",
    "stage_name": "string",
    "submission_time": "bigint",
    "completion_time": "bigint",
    "stage_duration": "bigint",
    "num_tasks": "int",
    **dict.fromkeys(COUNTERS, "bigint"),
}

# Rollups list time counters before data volume counters.
ROLLUP_TIME_COUNTERS = tuple(name for name in COUNTERS if name.endswith("_time"))
ROLLUP_VOLUME_COUNTERS = (
    *(
        name
        for name in COUNTERS
        if name not in ROLLUP_TIME_COUNTERS and not name.startswith("shuffle_")
    ),
    "shuffle_records_read",
    "shuffle_total_blocks_fetched",
    "shuffle_local_blocks_fetched",
    "shuffle_remote_blocks_fetched",
    "shuffle_total_bytes_read",
    "shuffle_local_bytes_read",
    "shuffle_remote_bytes_read",
    "shuffle_remote_bytes_read_to_disk",
    "shuffle_bytes_written",
    "shuffle_records_written",
)

# SQL expression for the total bytes read by a task or stage, including shuffle reads.
INPUT_BYTES = "bytes_read + shuffle_total_bytes_read"
