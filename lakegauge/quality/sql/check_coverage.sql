WITH days AS (
    SELECT subject_table, execution_ts::DATE AS day,
           day - lag(day) OVER (PARTITION BY subject_table ORDER BY day) - 1 AS gap
    FROM check_history
)
SELECT subject_table, min(day) AS first_day, max(day) AS last_day,
       ((SELECT max(day) FROM days) - last_day)::INTEGER AS days_stale,
       (last_day - first_day + 1 - count(DISTINCT day))::INTEGER AS missing_days,
       greatest(max(gap), 0)::INTEGER AS longest_gap, count(DISTINCT day) AS checked_days
FROM days GROUP BY subject_table
