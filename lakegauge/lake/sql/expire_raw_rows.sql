SELECT delivery_id, count(*) FILTER (expired) AS removed_rows, count(*) FILTER (NOT expired) AS kept_rows,
       min(received_at) FILTER (NOT expired) AS oldest_kept_at
FROM (SELECT *, received_at < TIMESTAMP '2025-06-23 20:00:00' AS expired FROM prices)
GROUP BY delivery_id
