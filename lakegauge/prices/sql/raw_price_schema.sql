WITH
-- include prices/sql/csv_records.sql
, cells AS (SELECT generate_subscripts(fields, 1) AS field_no, unnest(fields) AS cell FROM records),
typed AS (
    SELECT field_no,
           -- include prices/sql/cell_type.sql
           AS data_type
    FROM cells WHERE cell IS NOT NULL GROUP BY field_no
)
SELECT field_no, column_name, coalesce(data_type, 'string') AS data_type
FROM (VALUES (1, 'collected_on'), (2, 'product_id'), (3, 'product_name'), (4, 'store'), (5, 'price'))
    AS header (field_no, column_name)
LEFT JOIN typed USING (field_no)
