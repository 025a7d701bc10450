WITH parts AS (SELECT *, string_split(object_path, '/') AS names FROM lake_objects),
ancestors AS (SELECT *, unnest(range(1, len(names))) AS depth FROM parts)
SELECT array_to_string(names[1:depth], '/') || '/' AS folder_path, depth::INTEGER AS depth,
       count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes,
       sum(if(modified_at < TIMESTAMP '2025-06-24', size_bytes, 0))::BIGINT AS old_bytes, max(modified_at) AS last_modified_at
FROM ancestors GROUP BY 1, 2
