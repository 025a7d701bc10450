SELECT object_path, matched_prefix, size_bytes, modified_at,
       (epoch_us(TIMESTAMP '2025-07-01') - epoch_us(modified_at)) // 86400000000 AS age_days
FROM lake_objects
JOIN (VALUES ('spark-events/'), ('lake/raw/')) AS covered (matched_prefix) ON starts_with(object_path, matched_prefix)
WHERE modified_at < TIMESTAMP '2025-06-24'
