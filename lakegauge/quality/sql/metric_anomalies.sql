WITH points AS (
    SELECT subject_table, metric_name, metric_instance, epoch_ms(result_ms)::DATE AS metric_day,
           last(metric_value ORDER BY save_id, metric_value) AS metric_value
    FROM (SELECT *, unnest(metric_list, recursive := true) FROM metric_saves)
    WHERE metric_name IS NOT NULL AND metric_instance IS NOT NULL AND isfinite(metric_value)
    GROUP BY 1, 2, 3, 4
)
SELECT *, (count(*) OVER baseline)::INTEGER AS baseline_points, avg(metric_value) OVER baseline AS baseline_mean
FROM points
WINDOW baseline AS (
    PARTITION BY subject_table, metric_name, metric_instance ORDER BY metric_day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_points >= 5
    AND abs(metric_value - baseline_mean) > 3 * stddev_samp(metric_value) OVER baseline + 0.000001 * abs(baseline_mean)
