WITH records AS (FROM prices),
-- include prices/sql/price_metrics.sql
SELECT * FROM profile WHERE metric_name = 'Completeness'
