WITH files AS (
    SELECT regexp_extract(object_path, '(?s)^.*/') AS folder_path, regexp_extract(object_path, '[^/]*$') AS name,
           size_bytes, size_bytes < 134217728 AS is_small
    FROM lake_objects
)
SELECT folder_path, count(*) AS file_count, count(*) FILTER (is_small) AS small_files,
       (sum(size_bytes) FILTER (is_small))::BIGINT AS small_bytes,
       greatest(ceil(small_bytes / 209715200), 1)::BIGINT AS target_files
FROM files
WHERE name <> '' AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')
GROUP BY folder_path
HAVING small_files > target_files
