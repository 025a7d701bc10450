WITH used AS (
    SELECT store, collected_on, received_at::DATE - collected_on AS delay,
           collected_on - lag(collected_on) OVER (PARTITION BY store ORDER BY collected_on) - 1 AS gap
    FROM prices WHERE store IS NOT NULL AND collected_on IS NOT NULL
)
SELECT store, min(collected_on) AS first_day, max(collected_on) AS last_day,
       ((SELECT max(collected_on) FROM used) - last_day)::INTEGER AS days_stale,
       (last_day - first_day + 1 - count(DISTINCT collected_on))::INTEGER AS missing_days,
       greatest(max(gap), 0)::INTEGER AS longest_gap, count(*) FILTER (delay > 0) AS late_rows, max(delay)::INTEGER AS max_delay
FROM used GROUP BY store
