WITH stays AS (
    SELECT execution_id, host, min(launch_time) AS start_ms, max(finish_time) AS end_ms
    FROM task_history WHERE host IS NOT NULL AND finish_time > launch_time GROUP BY ALL
),
shared AS (
    SELECT own.execution_id, own.host, greatest(own.start_ms, other.start_ms) AS from_ms, least(own.end_ms, other.end_ms) AS to_ms
    FROM stays AS own JOIN stays AS other ON own.host = other.host AND own.execution_id <> other.execution_id
    WHERE from_ms < to_ms
),
newly_covered AS (
    SELECT *, greatest(to_ms - greatest(from_ms, max(to_ms) OVER (
        PARTITION BY execution_id, host ORDER BY from_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 0) AS ms
    FROM shared
)
SELECT stays.*, count(ms) AS other_runs, coalesce(sum(ms), 0)::BIGINT AS shared_ms
FROM stays LEFT JOIN newly_covered USING (execution_id, host) GROUP BY ALL
