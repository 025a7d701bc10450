WITH
-- include prices/sql/csv_records.sql
SELECT fields[1] AS collected_on FROM records
