WITH sides AS (
    SELECT * REPLACE (date_trunc('second', execution_ts) AS execution_ts), 1 AS lake, 0 AS loaded FROM check_history
    UNION ALL
    SELECT * REPLACE (date_trunc('second', execution_ts) AS execution_ts), 0, 1 FROM warehouse_checks
),
copies AS (SELECT * EXCLUDE (lake, loaded), sum(lake) AS lake, sum(loaded) AS loaded FROM sides GROUP BY ALL)
SELECT execution_id, sum(lake)::BIGINT AS lake_rows, sum(loaded)::BIGINT AS warehouse_rows,
       sum(greatest(lake - loaded, 0))::BIGINT AS missing_rows, sum(greatest(loaded - lake, 0))::BIGINT AS surplus_rows,
       CASE WHEN warehouse_rows = 0 THEN 'not_loaded' WHEN lake_rows = 0 THEN 'warehouse_only'
            WHEN missing_rows > 0 THEN 'incomplete' WHEN surplus_rows > 0 THEN 'surplus' ELSE 'equal' END AS load_state
FROM copies GROUP BY execution_id
