"""Analysis of an application's stage DAG: critical paths and the downstream impact of failures."""

from pyspark.sql import DataFrame

from lakegauge.functions.expressions import alias_columns
from lakegauge.operators.graphs import longest_paths, shortest_hops
from lakegauge.operators.joins import join_per_key
from lakegauge.sources.scratch import materialize
from lakegauge.telemetry.events import parse_events, parse_lines


def compute_critical_paths(event_log: DataFrame) -> DataFrame:
    """Compute each completed stage's duration across attempts and the longest path of completed stages ending at it."""
    attempts = materialize(
        parse_events(
            event_log,
            ["StageCompleted"],
            ["stage_id", "parent_ids", "submission_time", "event_ms"],
        ).select(
            *alias_columns(
                graph="app_id",
                node="stage_id",
                own_ms="greatest(event_ms - submission_time, 0)",
            ),
            "parent_ids",
        )
    )
    stages = attempts.groupBy("graph", "node").agg(*alias_columns(weight="sum(own_ms)"))
    edges = attempts.select(
        "graph", "node", *alias_columns(parent="explode(parent_ids)")
    ).filter("parent < node")
    completed_stages = attempts.select(
        "graph", *alias_columns(parent="node")
    ).distinct()
    parents = (
        join_per_key(edges, completed_stages, ["graph", "parent"], "left_semi")
        .groupBy("graph", "node")
        .agg(*alias_columns(parents="collect_set(parent)"))
    )
    nodes = stages.join(parents, ["graph", "node"], "left")
    return longest_paths(
        nodes.select(
            "graph", "node", "weight", *alias_columns(parents="nvl(parents, array())")
        )
    ).select(
        *alias_columns(
            app_id="graph",
            stage_id="node",
            own_ms="weight",
            path_ms="length",
            critical_parent="heaviest_parent",
        ),
        "depth",
    )


def compute_failure_impact(event_log: DataFrame) -> DataFrame:
    """For each stage with a failed attempt, return that stage and all downstream stages with minimum hop counts."""
    stages = materialize(
        parse_lines(
            event_log,
            ["StageSubmitted", "StageCompleted"],
            ["stage_id", "parent_ids", "failure_reason"],
        ).select(
            *alias_columns(graph="app_id", failed="failure_reason IS NOT NULL"),
            "stage_id",
            "parent_ids",
        )
    )
    failed_stages = (
        stages.filter("failed")
        .select("graph", *alias_columns(source="stage_id"))
        .distinct()
    )
    edges = stages.select(
        "graph", *alias_columns(parent="explode(parent_ids)", child="stage_id")
    ).distinct()
    return shortest_hops(failed_stages, edges).select(
        *alias_columns(app_id="graph", failed_stage_id="source", stage_id="node"),
        "hops",
    )
