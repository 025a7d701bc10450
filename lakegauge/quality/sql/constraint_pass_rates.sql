WITH weeks AS (
    SELECT subject_table, check_name, constraint_name, date_trunc('week', execution_ts)::DATE AS week_start,
           count(DISTINCT execution_id) AS runs,
           count(DISTINCT execution_id) FILTER (constraint_status <> 'Success') AS failed_runs,
           (runs - failed_runs) / runs AS pass_rate
    FROM check_history GROUP BY 1, 2, 3, 4
)
SELECT weeks.*, earlier.pass_rate AS previous_pass_rate
FROM weeks
LEFT JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weeks) AS earlier
    USING (subject_table, check_name, constraint_name, week_start)
