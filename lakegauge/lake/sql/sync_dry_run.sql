SELECT * FROM staged_files AS staged
WHERE (starts_with(object_path, 'lake/') OR starts_with(object_path, 'teste/')) AND NOT EXISTS (
    FROM lake_objects
    WHERE object_path = staged.object_path AND size_bytes = staged.size_bytes AND modified_at >= staged.modified_at
)
