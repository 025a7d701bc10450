WITH
-- include quality/sql/stored_metrics.sql
SELECT subject_table, epoch_ms(result_ms) AS result_ts, tag_value, entity, metric_instance, metric_name, metric_value
FROM stored_metrics
WHERE len([pair FOR pair IN tag_pairs IF pair.tag_key = 'env' AND pair.tag_value = 'prod']) > 0
  AND result_ts >= TIMESTAMP '2025-04-01' AND result_ts < TIMESTAMP '2025-06-01'
