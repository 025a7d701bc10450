WITH
-- include prices/sql/csv_records.sql
SELECT collected_on, product_id, product_name, store, price FROM records
