WITH objects AS (
    SELECT split_part(object_path, '/', 1) AS bucket_name, size_bytes FROM lake_objects
    UNION ALL VALUES ('spark-events', NULL), ('lake', NULL)
)
SELECT bucket_name,
       count(size_bytes) FILTER (purged) AS removed_objects, coalesce(sum(size_bytes) FILTER (purged), 0)::BIGINT AS removed_bytes,
       count(size_bytes) FILTER (NOT purged) AS kept_objects, coalesce(sum(size_bytes) FILTER (NOT purged), 0)::BIGINT AS kept_bytes
FROM (SELECT *, bucket_name IN ('spark-events', 'lake') AS purged FROM objects)
GROUP BY bucket_name
