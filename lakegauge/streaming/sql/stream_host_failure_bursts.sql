WITH gaps AS (
    SELECT host, finish_time, execution_id, finish_time - lag(finish_time) OVER (PARTITION BY host ORDER BY finish_time) AS gap
    FROM task_history WHERE host IS NOT NULL AND NOT successful
),
bursts AS (SELECT *, count(*) FILTER (gap >= 300000) OVER (PARTITION BY host ORDER BY finish_time) AS burst FROM gaps)
SELECT host, min(finish_time) AS first_ms, max(finish_time) AS last_ms, count(*) AS failures, count(DISTINCT execution_id) AS runs
FROM bursts GROUP BY host, burst HAVING count(*) >= 2
