WITH outputs AS (
    SELECT *, string_split(object_path, '/') AS names, array_to_string(names[1:4], '/') || '/' AS output_folder,
           list_contains(names[5:len(names) - 1], '_temporary') AS is_temporary
    FROM lake_objects
    WHERE starts_with(object_path, 'lake/output/') AND len(names) >= 5
)
SELECT output_folder, bool_or(object_path = output_folder || '_SUCCESS') AS has_marker,
       count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes, count(*) FILTER (is_temporary) AS temporary_objects,
       sum(if(is_temporary, size_bytes, 0))::BIGINT AS temporary_bytes, max(modified_at) AS last_modified_at
FROM outputs
GROUP BY output_folder
HAVING NOT has_marker OR temporary_objects > 0
