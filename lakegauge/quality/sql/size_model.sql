-- Each table's daily sizes, and a week's forecast from `period.first_day` that is fitted to the days before
-- `period.fitted_until`, by the normal equations of the centred day and weekend variables.
points AS (
    SELECT subject_table, epoch_ms(result_ms)::DATE AS metric_day,
           last(metric_value ORDER BY save_id, metric_value) AS size
    FROM (SELECT *, unnest(metric_list, recursive := true) FROM metric_saves)
    WHERE metric_name = 'Size' AND isfinite(metric_value)
    GROUP BY 1, 2
),
moments AS (
    SELECT subject_table, count(*)::INTEGER AS training_days,
           avg(d) AS mean_d, avg(w) AS mean_w, avg(size) AS mean_size, var_pop(d) AS dd, var_pop(w) AS ww,
           covar_pop(d, w) AS dw, covar_pop(d, size) AS ds, covar_pop(w, size) AS ws
    FROM (SELECT *, metric_day - first_day AS d, (isodow(metric_day) >= 6)::INTEGER AS w FROM points, period)
    WHERE metric_day < fitted_until
    GROUP BY subject_table HAVING sum(w) >= 2 AND sum(1 - w) >= 2
),
forecast AS (
    SELECT subject_table, first_day + d::INTEGER AS forecast_day, training_days,
           mean_size + ((ds * ww - ws * dw) * (d - mean_d)
                        + (ws * dd - ds * dw) * ((isodow(forecast_day) >= 6)::INTEGER - mean_w))
               / (dd * ww - dw * dw) AS expected_size
    FROM moments, period, range(7) AS days (d)
)
