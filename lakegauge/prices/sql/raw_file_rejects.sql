WITH screened AS (
-- include prices/sql/csv_typed_ingest.sql
)
SELECT file_path, reject_reason, count(*) AS rejected_records, min(line_no) AS first_line_no,
       count(*) / any_value(records) AS rejected_share
FROM (SELECT *, count(*) OVER (PARTITION BY file_path) AS records FROM screened)
WHERE reject_reason IS NOT NULL
GROUP BY file_path, reject_reason
