"""Longest and shortest paths over many dependency graphs of arbitrary size and depth.

One join per hop would take as many Spark jobs as the longest path has edges, and one task per graph would fail on a
very large graph. Instead, each graph's nodes are ranked by id and partitioned into blocks. Edges within a block are
traversed locally in a task, and edges between blocks are handled by joins. Graphs that fit in one block finish in the
first iteration, however sparse their ids. A path takes one more iteration for each block boundary it crosses, and each
iteration reads only what the previous one left unresolved.

Graphs are identified by the string column ``graph``; nodes are 64-bit ids.
"""

import heapq
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr
from pyspark.sql.pandas.types import from_arrow_schema

from lakegauge.functions.expressions import alias_columns
from lakegauge.operators.combine import union_by_name
from lakegauge.operators.joins import StoredPartners
from lakegauge.operators.ordered import OrderedGroups, sum_preceding
from lakegauge.sources.scratch import materialize

NODES_PER_BLOCK = 20_000
SOURCES_PER_SEARCH = 64

_ROWS_PER_BATCH = 10_000

_RESOLVED_PARENTS_TYPE = pa.list_(
    pa.struct([("parent", pa.int64()), ("length", pa.int64()), ("depth", pa.int32())])
)
_LONGEST_PATH_SCHEMA = pa.schema(
    [
        ("graph", pa.string()),
        ("node", pa.int64()),
        ("weight", pa.int64()),
        ("block", pa.int64()),
        ("parents", pa.list_(pa.int64())),
        ("known", _RESOLVED_PARENTS_TYPE),
        ("length", pa.int64()),
        ("heaviest_parent", pa.int64()),
        ("depth", pa.int32()),
    ]
)
_REACHED_NODES_SCHEMA = pa.schema(
    [
        ("graph", pa.string()),
        ("source", pa.int64()),
        ("source_set", pa.int64()),
        ("node", pa.int64()),
        ("hops", pa.int32()),
    ]
)

# Pickle the block functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def longest_paths(nodes_df: DataFrame, block_size: int = NODES_PER_BLOCK) -> DataFrame:
    """Compute the maximum-weight path ending at each node.

    ``nodes_df`` has one row per ``graph`` and ``node``, with its ``weight`` and an array of ``parents``. Every parent
    must be a node with a smaller id. The result adds ``length`` (the path weight, including the node's own),
    ``heaviest_parent`` (ties broken by smallest id) and ``depth`` (the maximum node count of any path to the node).
    """
    results = []
    empty_parents = expr(
        "CAST(array() AS array<struct<parent bigint, length bigint, depth int>>)"
    )
    pending_df = _assign_blocks(nodes_df, "node", block_size).withColumn(
        "known", empty_parents
    )
    while True:
        paths_df = materialize(
            _per_block(
                pending_df,
                ["graph", "block"],
                _resolve_block_paths,
                _LONGEST_PATH_SCHEMA,
            )
        )
        resolved_df = paths_df.filter("depth IS NOT NULL").drop(
            "block", "parents", "known"
        )
        unresolved_df = paths_df.filter("depth IS NULL").drop(
            "length", "heaviest_parent", "depth"
        )
        results.append(resolved_df)
        if unresolved_df.isEmpty():
            return union_by_name(results)
        if resolved_df.isEmpty():
            raise ValueError("every parent must be a node with a smaller id")
        resolved_parents_df = (
            unresolved_df.select("graph", "node", explode("parents").alias("parent"))
            .join(resolved_df.withColumnRenamed("node", "parent"), ["graph", "parent"])
            .groupBy("graph", "node")
            .agg(*alias_columns(learned="collect_list(struct(parent, length, depth))"))
        )
        joined_df = unresolved_df.join(resolved_parents_df, ["graph", "node"], "left")
        pending_df = joined_df.withColumn(
            "known", expr("concat(known, nvl(learned, array()))")
        ).drop("learned")


def shortest_hops(
    sources_df: DataFrame, edges_df: DataFrame, block_size: int = NODES_PER_BLOCK
) -> DataFrame:
    """Return every node reachable from each source, with the minimum number of ``hops``.

    ``sources_df`` has ``graph`` and ``source``. ``edges_df`` has ``graph``, ``parent`` and ``child``, and may contain
    cycles. A source reaches itself in 0 hops.
    """
    source_sets_df = _assign_blocks(
        sources_df, "source", SOURCES_PER_SEARCH
    ).withColumnRenamed("block", "source_set")
    endpoints_df = edges_df.select(
        "graph", *alias_columns(node="explode(array(parent, child))")
    )
    nodes_df = union_by_name(
        [endpoints_df, sources_df.select("graph", *alias_columns(node="source"))]
    ).distinct()
    block_lookup = StoredPartners.of(
        _assign_blocks(nodes_df, "node", block_size), ["graph", "node"]
    )
    child_blocks_df = block_lookup.join(edges_df.withColumnRenamed("child", "node"))
    block_edges_df = materialize(
        block_lookup.join(
            child_blocks_df.select(
                "graph",
                *alias_columns(node="parent", child="node", child_block="block"),
            )
        )
    )
    local_edges_df = block_edges_df.filter("block = child_block")
    cross_block_edges_df = block_edges_df.filter("block != child_block").drop("block")
    frontier_df = block_lookup.join(
        source_sets_df.select("*", *alias_columns(node="source", hops="0"))
    )
    if cross_block_edges_df.isEmpty():
        return _search_blocks(frontier_df, local_edges_df).drop("source_set")

    # boundary_df tracks the minimum hops from each source to each node where it has entered a block.
    results, boundary_df = [], frontier_df
    while not frontier_df.isEmpty():
        results.append(materialize(_search_blocks(frontier_df, local_edges_df)))
        candidates_df = cross_block_edges_df.join(
            results[-1], ["graph", "node"]
        ).select(
            "graph",
            "source",
            "source_set",
            *alias_columns(node="child", block="child_block", new_hops="hops + 1"),
        )
        boundary_df = materialize(
            union_by_name([boundary_df, candidates_df])
            .groupBy("graph", "source", "source_set", "node", "block")
            .agg(
                *alias_columns(
                    is_open="min(hops) IS NULL OR min(new_hops) < min(hops)",
                    hops="min(least(hops, new_hops))",
                )
            )
        )
        frontier_df = boundary_df.filter("is_open").drop("is_open")
    return (
        union_by_name(results or [frontier_df])
        .groupBy("graph", "source", "node")
        .agg(*alias_columns(hops="min(hops)"))
    )


def _assign_blocks(rows: DataFrame, node_col: str, block_size: int) -> DataFrame:
    """Add a ``block`` index that groups each graph's rows, ordered by id, into blocks of ``block_size``."""
    ranked = OrderedGroups.of(rows, ["graph"], [node_col]).with_running(
        block=sum_preceding("1L")
    )
    return ranked.rows.withColumn("block", expr(f"block div {block_size:d}"))


def _search_blocks(frontier_df: DataFrame, local_edges_df: DataFrame) -> DataFrame:
    """Find the nodes reachable from each source's frontier nodes using only edges within the same block."""
    search_keys = ["graph", "block", "source_set"]
    active_edges_df = (
        frontier_df.select(*search_keys)
        .distinct()
        .join(local_edges_df, ["graph", "block"])
    )
    return _per_block(
        union_by_name([frontier_df, active_edges_df]),
        search_keys,
        _search_block,
        _REACHED_NODES_SCHEMA,
    )


def _per_block(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[list[dict]], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply a function to the rows of each key. A single Arrow batch can hold many small blocks."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(*keys)
        )
        results = (result for _, block in blocks for result in function(list(block)))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, from_arrow_schema(schema))
    )


def _resolve_block_paths(rows: list[dict]) -> list[dict]:
    """Compute the longest path for each node in a block whose parents are all resolved, in ascending id order."""
    resolved = {
        parent_path["parent"]: parent_path
        for row in rows
        for parent_path in row["known"]
    }
    for row in sorted(rows, key=itemgetter("node")):
        parents = row["parents"]
        if all(parent in resolved for parent in parents):
            heaviest_parent = min(
                parents,
                key=lambda parent: (-resolved[parent]["length"], parent),
                default=None,
            )
            row["heaviest_parent"] = heaviest_parent
            row["length"] = row["weight"] + (
                resolved[heaviest_parent]["length"] if parents else 0
            )
            row["depth"] = 1 + max(
                (resolved[parent]["depth"] for parent in parents), default=0
            )
            resolved[row["node"]] = row
    return rows


def _search_block(rows: list[dict]) -> Iterator[dict]:
    """Run Dijkstra's algorithm within a block for each source, starting from its frontier nodes."""
    children = defaultdict(list)
    queues = defaultdict(list)
    for row in rows:
        if row["source"] is None:
            children[row["node"]].append(row["child"])
        else:
            heapq.heappush(queues[row["source"]], (row["hops"], row["node"]))
    for source, queue in queues.items():
        visited = set()
        while queue:
            hops, node = heapq.heappop(queue)
            if node not in visited:
                visited.add(node)
                yield {**rows[0], "source": source, "node": node, "hops": hops}
                for child in children.get(node, ()):
                    heapq.heappush(queue, (hops + 1, child))
