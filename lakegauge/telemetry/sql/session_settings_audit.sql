WITH
-- include telemetry/sql/log_events.sql
, standard (setting_name, expected_value) AS (
    VALUES ('spark.sql.shuffle.partitions', '200'),
           ('spark.sql.adaptive.advisoryPartitionSizeInBytes', '200MB'),
           ('spark.sql.adaptive.coalescePartitions.minPartitionSize', '128MB'),
           ('spark.sql.adaptive.coalescePartitions.parallelismFirst', 'false'),
           ('spark.driver.memory', '5G')
),
latest AS (SELECT app_id, arg_max(j, line_no) AS j FROM log_events WHERE kind = 'EnvironmentUpdate' GROUP BY app_id)
SELECT app_id, setting_name, expected_value, j ->> ('/Spark Properties/' || setting_name) AS actual_value
FROM latest, standard
WHERE translate(actual_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') IS DISTINCT FROM lower(expected_value)
