WITH period (first_day, fitted_until) AS (VALUES (DATE '2025-06-24', DATE '2025-06-24')),
-- include quality/sql/size_model.sql
SELECT forecast.*, size AS saved_size, abs(size - expected_size) > 0.2 * abs(expected_size) AS unexpected
FROM forecast JOIN points ON points.subject_table = forecast.subject_table AND metric_day = forecast_day
