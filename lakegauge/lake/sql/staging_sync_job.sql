SELECT object_path,
       CASE WHEN stored.size_bytes IS NULL THEN 'copy' WHEN staged.size_bytes IS NULL THEN 'keep'
            WHEN staged.size_bytes <> stored.size_bytes OR staged.modified_at > stored.modified_at THEN 'overwrite'
            ELSE 'skip' END AS sync_action,
       coalesce(staged.size_bytes, stored.size_bytes) AS size_bytes
FROM (FROM staged_files WHERE starts_with(object_path, 'lake/') OR starts_with(object_path, 'teste/')) AS staged
FULL JOIN lake_objects AS stored USING (object_path)
