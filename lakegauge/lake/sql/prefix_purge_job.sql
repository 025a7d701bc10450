SELECT object_path, size_bytes, modified_at FROM lake_objects WHERE starts_with(object_path, 'lake/output/')
