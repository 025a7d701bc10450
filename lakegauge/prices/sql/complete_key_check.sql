WITH records AS (FROM prices),
-- include prices/sql/price_metrics.sql
, chosen AS (FROM judged WHERE constraint_no <= 3)
-- include prices/sql/constraint_results.sql
