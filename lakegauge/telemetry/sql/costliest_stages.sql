WITH locations AS (
    SELECT subject_table, stage_name, count(*) AS attempts, sum(executor_run_time)::BIGINT AS executor_run_time,
           sum(jvm_gc_time)::BIGINT AS jvm_gc_time, sum(disk_bytes_spilled)::BIGINT AS disk_bytes_spilled,
           sum(shuffle_bytes_written)::BIGINT AS shuffle_bytes_written
    FROM stage_history GROUP BY ALL
)
SELECT subject_table,
       (row_number() OVER (PARTITION BY subject_table ORDER BY executor_run_time DESC, stage_name NULLS LAST))::INTEGER AS cost_rank,
       * EXCLUDE (subject_table),
       executor_run_time / nullif(sum(executor_run_time) OVER (PARTITION BY subject_table), 0) AS time_share
FROM locations
QUALIFY cost_rank <= 3
