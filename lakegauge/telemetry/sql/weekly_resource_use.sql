SELECT ['table_week', 'table', 'week', 'all'][grouping(subject_table, week_start) + 1] AS grain, subject_table, week_start,
       count(*) AS tasks, sum(duration)::BIGINT AS duration, sum(bytes_read)::BIGINT AS bytes_read,
       sum(shuffle_bytes_written)::BIGINT AS shuffle_bytes_written, sum(disk_bytes_spilled)::BIGINT AS disk_bytes_spilled,
       max(peak_execution_memory) AS peak_execution_memory,
       sum(executor_cpu_time) / nullif(sum(duration), 0) AS cpu_share,
       sum(jvm_gc_time) / nullif(sum(duration), 0) AS gc_share,
       sum(shuffle_fetch_wait_time) / nullif(sum(duration), 0) AS fetch_wait_share,
       sum(scheduler_delay) / nullif(sum(duration), 0) AS scheduler_share
FROM (SELECT *, date_trunc('week', execution_date)::DATE AS week_start FROM task_history)
GROUP BY CUBE (subject_table, week_start)
HAVING count(*) > 0
