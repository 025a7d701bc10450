WITH minutes AS (
    SELECT *, unnest(range(floor(launch_time / 60000)::BIGINT * 60000, finish_time, 60000)) AS start_ms
    FROM task_history WHERE finish_time - launch_time BETWEEN 1 AND 86400000
)
SELECT epoch_ms(start_ms) AS minute_start,
       sum(least(finish_time, start_ms + 60000) - greatest(launch_time, start_ms))::BIGINT AS task_ms,
       count(*) AS tasks, count(DISTINCT execution_id) AS runs, count(DISTINCT host) AS hosts
FROM minutes GROUP BY start_ms
