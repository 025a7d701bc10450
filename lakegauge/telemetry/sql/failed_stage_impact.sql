WITH RECURSIVE
-- include telemetry/sql/log_events.sql
, links AS (SELECT DISTINCT * FROM (SELECT app_id, stage_id, unnest(parent_ids) AS parent FROM stage_lines)),
-- No shortest chain has as many links as its application has stages, which ends the walk around a cycle.
sizes AS (SELECT app_id, count(DISTINCT stage_id) AS stages FROM stage_lines GROUP BY app_id),
reached (app_id, failed_stage_id, stage_id, hops) AS (
    SELECT DISTINCT app_id, stage_id, stage_id, 0 FROM stage_lines WHERE failed
    UNION
    SELECT reached.app_id, failed_stage_id, links.stage_id, hops + 1
    FROM reached
    JOIN links ON links.app_id = reached.app_id AND links.parent = reached.stage_id
    JOIN sizes ON sizes.app_id = reached.app_id AND hops < stages
)
SELECT app_id, failed_stage_id, stage_id, min(hops) AS hops FROM reached GROUP BY ALL
