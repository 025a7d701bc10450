WITH
-- include prices/sql/csv_records.sql
, cells AS (
    SELECT file_path, line_no, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS cell FROM csv_lines
),
typed AS (
    SELECT file_path, field_no, count(*) AS value_count,
           -- include prices/sql/cell_type.sql
           AS data_type
    FROM cells WHERE line_no > 1 AND cell IS NOT NULL GROUP BY ALL
),
schemas AS (
    SELECT file_path, field_no::INTEGER AS field_no, coalesce(cell, '') AS column_name,
           coalesce(value_count, 0) AS value_count, coalesce(data_type, 'string') AS data_type
    FROM cells LEFT JOIN typed USING (file_path, field_no) WHERE line_no = 1
),
usual AS (
    SELECT column_name, data_type AS usual_type FROM schemas GROUP BY column_name, data_type
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, data_type) = 1
)
SELECT * FROM schemas JOIN usual USING (column_name)
