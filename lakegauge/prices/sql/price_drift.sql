WITH used AS (
    SELECT store, date_trunc('month', collected_on)::DATE AS month_start, price
    FROM prices WHERE store IS NOT NULL AND collected_on IS NOT NULL AND isfinite(price)
),
paired AS (
    SELECT store, month_start, price, 1 AS this, 0 AS previous FROM used
    UNION ALL
    SELECT store, (month_start + INTERVAL 1 MONTH)::DATE, price, 0, 1 FROM used
),
shares AS (
    SELECT *, sum(this) OVER up_to / sum(this) OVER months - sum(previous) OVER up_to / sum(previous) OVER months AS difference
    FROM paired
    WINDOW months AS (PARTITION BY store, month_start), up_to AS (PARTITION BY store, month_start ORDER BY price)
)
SELECT store, month_start, sum(this)::BIGINT AS row_count, sum(previous)::BIGINT AS previous_count, max(abs(difference)) AS distance
FROM shares GROUP BY store, month_start HAVING row_count > 0 AND previous_count > 0
