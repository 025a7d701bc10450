WITH
-- include prices/sql/csv_records.sql
SELECT file_path, line_no,
       if(len(fields) = 5, COLUMNS('^(collected_on|product_id|product_name|store|price)$'), NULL) AS '\1',
       CASE WHEN len(fields) <> 5 THEN 'field_count'
            WHEN fields[1] IS NOT NULL AND collected_on IS NULL THEN 'collected_on'
            WHEN fields[2] IS NOT NULL AND product_id IS NULL THEN 'product_id'
            WHEN fields[5] IS NOT NULL AND price IS NULL THEN 'price' END AS reject_reason
FROM records
