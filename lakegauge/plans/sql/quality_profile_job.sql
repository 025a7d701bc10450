WITH
-- include prices/sql/csv_records.sql
,
-- include prices/sql/price_metrics.sql
SELECT * FROM profile
