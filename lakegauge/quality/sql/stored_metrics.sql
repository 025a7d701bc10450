-- One row per metric of each save that no later save replaced.
surviving AS (
    FROM metric_saves
    QUALIFY save_id = max(save_id) OVER (
        PARTITION BY subject_table, result_ms, list_sort(list_distinct([coalesce(to_json(pair), 'null') FOR pair IN tag_pairs]))
    )
),
stored_metrics AS (
    SELECT save_id, subject_table, result_ms, tag_pairs,
           list_max([pair.tag_value FOR pair IN tag_pairs IF pair.tag_key = 'tag']) AS tag_value,
           unnest(metric_list, recursive := true)
    FROM surviving
)
