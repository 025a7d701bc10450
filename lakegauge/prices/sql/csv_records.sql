-- The fields of every non-blank line, and the typed records after the header.
csv_lines AS (
    SELECT file_path, line_no,
           [nullif(CASE WHEN starts_with(raw, '"') THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                        ELSE raw END, '')
            FOR raw IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS fields
    FROM price_csv
    WHERE replace(line_text, ' ', '') <> ''
),
records AS (
    SELECT file_path, line_no, fields,
           CASE WHEN regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fields[1] >= '0001'
                THEN try_cast(fields[1] AS DATE) END AS collected_on,
           CASE WHEN regexp_full_match(fields[2], '-?[0-9]+') THEN try_cast(fields[2] AS BIGINT) END AS product_id,
           fields[3] AS product_name,
           fields[4] AS store,
           CASE WHEN regexp_full_match(fields[5], '-?[0-9]+(\.[0-9]+)?') THEN try_cast(fields[5] AS DOUBLE) END AS price
    FROM csv_lines
    WHERE line_no > 1
)
