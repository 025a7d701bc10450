WITH cells AS MATERIALIZED (
    SELECT row_no, place,
           [collected_on::VARCHAR, delivery_id::VARCHAR, product_id::VARCHAR, product_name, store][place] AS value
    FROM (SELECT row_number() OVER () AS row_no, * FROM prices), range(1, 6) AS places (place)
),
joint AS (
    SELECT a.place AS first_place, b.place AS second_place, a.value AS first_value, b.value AS second_value,
           count(*) AS copies
    FROM cells AS a JOIN cells AS b ON a.row_no = b.row_no AND a.place < b.place
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT *, sum(copies) OVER (PARTITION BY first_place, second_place) AS total,
           sum(copies) OVER same_first AS first_copies, sum(copies) OVER same_second AS second_copies,
           max(copies) OVER same_first / count(*) OVER same_first AS first_kept,
           max(copies) OVER same_second / count(*) OVER same_second AS second_kept
    FROM joint
    WINDOW same_first AS (PARTITION BY first_place, second_place, first_value),
           same_second AS (PARTITION BY first_place, second_place, second_value)
),
names AS (
    SELECT place, ['collected_on', 'delivery_id', 'product_id', 'product_name', 'store'][place] AS name
    FROM range(1, 6) AS places (place)
)
SELECT a.name AS first_column, b.name AS second_column, coalesce(sum(copies), 0)::BIGINT AS row_count,
       sum(copies / total * ln(total / first_copies)) AS first_entropy,
       sum(copies / total * ln(total / second_copies)) AS second_entropy,
       sum(copies / total * ln(copies * total / first_copies / second_copies)) AS mutual_information,
       sum(first_kept / total) AS first_determines, sum(second_kept / total) AS second_determines
FROM names AS a JOIN names AS b ON a.place < b.place
LEFT JOIN shares ON first_place = a.place AND second_place = b.place
GROUP BY a.name, b.name
