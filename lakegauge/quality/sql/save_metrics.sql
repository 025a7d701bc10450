WITH
-- include quality/sql/stored_metrics.sql
SELECT * EXCLUDE (tag_pairs) FROM stored_metrics
