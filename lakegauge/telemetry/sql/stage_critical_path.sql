WITH RECURSIVE
-- include telemetry/sql/log_events.sql
, stages AS (
    SELECT app_id, stage_id, sum(greatest(completed - submitted, 0))::BIGINT AS own_ms FROM stage_lines WHERE is_end GROUP BY ALL
),
links AS (
    SELECT DISTINCT app_id, stage_id, parent
    FROM (SELECT app_id, stage_id, unnest(parent_ids) AS parent FROM stage_lines WHERE is_end)
    WHERE parent < stage_id
),
-- The heaviest chain of each number of stages that ends in each stage.
chains (app_id, stage_id, chain_ms, depth) AS (
    SELECT app_id, stage_id, own_ms, 1 FROM stages
    UNION ALL
    SELECT links.app_id, links.stage_id, max(chain_ms + own_ms), depth + 1
    FROM chains
    JOIN links ON links.app_id = chains.app_id AND links.parent = chains.stage_id
    JOIN stages ON stages.app_id = links.app_id AND stages.stage_id = links.stage_id
    GROUP BY links.app_id, links.stage_id, depth
),
paths AS (SELECT app_id, stage_id, max(chain_ms) AS path_ms, max(depth) AS depth FROM chains GROUP BY ALL),
critical AS (
    SELECT links.app_id, links.stage_id, first(parent ORDER BY path_ms DESC, parent) AS critical_parent
    FROM links JOIN paths ON paths.app_id = links.app_id AND paths.stage_id = links.parent GROUP BY ALL
)
SELECT app_id, stage_id, own_ms, path_ms, critical_parent, depth
FROM stages JOIN paths USING (app_id, stage_id) LEFT JOIN critical USING (app_id, stage_id)
