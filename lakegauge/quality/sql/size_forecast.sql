WITH period (first_day, fitted_until) AS (VALUES (DATE '2025-07-01', DATE 'infinity')),
-- include quality/sql/size_model.sql
SELECT * FROM forecast
