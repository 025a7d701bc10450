WITH counted AS (
    SELECT *, count(*) AS copies FROM warehouse_checks ANTI JOIN check_history USING (execution_id) GROUP BY ALL
), real AS (
    SELECT * REPLACE (copies // min(copies) OVER (PARTITION BY execution_id) AS copies) FROM counted
)
SELECT * FROM check_history
UNION ALL
SELECT real.* EXCLUDE (copies) FROM real, unnest(range(copies))
