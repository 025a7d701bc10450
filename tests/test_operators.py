"""Test generic operators against brute-force results, with a hot key holding a third of the rows."""

import math
import random
from collections import Counter, defaultdict, deque
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, spark_partition_id

from lakegauge.operators import graphs
from lakegauge.operators.conform import (
    TableSpec,
    cluster_by_sort_key,
    enforce_schema,
    split_valid_and_rejected,
)
from lakegauge.operators.graphs import longest_paths, shortest_hops
from lakegauge.operators.joins import join_per_key, filter_new_keys
from lakegauge.operators.lineage import Run, with_run_metadata
from lakegauge.operators.ordered import (
    OrderedGroups,
    group_sum,
    max_preceding,
    sum_preceding,
)
from lakegauge.operators.quantiles import Quantile, exact_quantiles
from lakegauge.operators.relational import (
    select_columns,
    preview_sql,
    cross_join_ranges,
)
from lakegauge.operators.slices import IS_BOUNDARY, SLICE, find_slice_boundaries
from lakegauge.session import get_broadcast_threshold
from tests.support import assert_rows, get_executed_plan, settings


def make_skewed_rows(count: int = 1500) -> list[tuple]:
    rng = random.Random(1)
    return [
        (
            "hot" if position % 3 == 0 else rng.choice([None, *"abcdefghij"]),
            position,
            rng.randrange(-50, 200),
        )
        for position in range(count)
    ]


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.fixture
def skewed(spark):
    return spark.createDataFrame(
        make_skewed_rows(), "key string, place bigint, value bigint"
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    labels = {"hot": 1, None: 2, "a": 3, "unused": 4}
    expected = {
        "inner": [
            (*row, labels[row[0]]) for row in make_skewed_rows() if row[0] in labels
        ],
        "left": [(*row, labels.get(row[0])) for row in make_skewed_rows()],
        "left_semi": [row for row in make_skewed_rows() if row[0] in labels],
        "left_anti": [row for row in make_skewed_rows() if row[0] not in labels],
    }
    lookup_df = spark.createDataFrame(list(labels.items()), "key string, label int")
    assert_rows(join_per_key(skewed, lookup_df, ["key"], how), expected[how])


@pytest.mark.usefixtures("at_scale")
def test_salted_join_distributes_hot_key_with_mismatched_key_types(spark):
    df = spark.range(4000).selectExpr("7L AS key", "id")
    joined_df = join_per_key(df, spark.range(10).selectExpr("int(id) AS key"), ["key"])
    assert joined_df.count() == 4000
    assert largest_task_share(joined_df) < 0.2


def test_filter_new_keys_keeps_all_rows_with_unseen_keys(spark, skewed):
    existing_df = spark.createDataFrame(
        [("a",), ("a",), (None,), ("unused",)], "key string"
    )
    assert_rows(
        filter_new_keys(skewed, existing_df, ["key"]),
        [row for row in make_skewed_rows() if row[0] not in ("a", None)],
    )


def test_small_lookup_table_is_broadcast(skewed):
    joined_df = join_per_key(skewed, skewed.groupBy("key").count(), ["key"])
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)
    assert "hashpartitioning" not in get_executed_plan(joined_df)


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("count", [12, 1500])
def test_running_aggregates_span_slice_boundaries(spark, count):
    rows = make_skewed_rows(count)
    groups = OrderedGroups.of(
        spark.createDataFrame(rows, "key string, place bigint, value bigint"),
        ["key"],
        ["place"],
    )
    result = groups.with_running(
        before=sum_preceding("value"),
        peak=max_preceding("value"),
        total=group_sum("value"),
    )
    expected = []
    for key, position, value in rows:
        preceding = [row[2] for row in rows[:position] if row[0] == key]
        total = sum(row[2] for row in rows if row[0] == key)
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding),
                max(preceding, default=None),
                total,
                preceding[-3:],
            )
        )
    assert_rows(result.with_preceding("recent", "value", 3).rows, expected)


@pytest.mark.usefixtures("at_scale")
def test_single_ordered_group_is_distributed_across_tasks(spark):
    groups = OrderedGroups.of(
        spark.range(4000).selectExpr("1 AS key", "id"), ["key"], ["id"]
    )
    assert (
        largest_task_share(
            groups.with_running(before=sum_preceding("id")).rows.filter("before >= 0")
        )
        < 0.3
    )


@pytest.mark.usefixtures("at_scale")
def test_only_large_groups_are_sliced_and_slices_follow_sort_order(spark):
    amount_sql = "CASE id % 50 WHEN 0 THEN NULL WHEN 2 THEN double('NaN') WHEN 4 THEN -0.0D ELSE id - 3000 END AS amount"
    df = spark.range(9000).selectExpr(
        "nullif(id % 2 * (id % 200), 0) AS key", amount_sql, "id"
    )
    sliced_df = find_slice_boundaries(df, ["key"], ["amount", "id"]).apply(df)
    assert_rows(sliced_df.filter(IS_BOUNDARY).select("key").distinct(), [(None,)])
    slice_ids = [
        row[SLICE]
        for row in sliced_df.filter(IS_BOUNDARY).orderBy("amount", "id").collect()
    ]
    assert slice_ids == sorted(slice_ids) and len(slice_ids) == 4500
    assert max(Counter(slice_ids).values()) < 300


def test_table_without_large_groups_uses_single_window(skewed):
    plan = get_executed_plan(
        OrderedGroups.of(skewed, ["key"], ["place"])
        .with_running(before=sum_preceding("value"))
        .rows
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("10485760b", 10 * 2**20), ("64k", 2**16), ("2GB", 2**31)],
)
def test_broadcast_threshold_is_read_from_session_config(spark, text, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert get_broadcast_threshold(spark) == size


@pytest.mark.usefixtures("at_scale")
def test_exact_quantiles(skewed):
    probabilities = {"low": 0.07, "middle": 0.5, "top": 1}
    groups = defaultdict(list)
    for key, _, value in make_skewed_rows():
        groups[key].append(value)
    expected = [
        (
            key,
            len(values),
            *[
                sorted(values)[math.ceil(Fraction(str(p)) * len(values)) - 1]
                for p in probabilities.values()
            ],
        )
        for key, values in groups.items()
    ]
    assert_rows(
        exact_quantiles(
            skewed,
            ["key"],
            **{name: Quantile("value", p) for name, p in probabilities.items()},
        ),
        expected,
    )


@pytest.mark.parametrize(("size", "block_size"), [(40, 9), (3000, 20_000)])
def test_longest_paths_within_and_across_blocks(spark, size, block_size):
    rng = random.Random(2)
    nodes, expected = [], {}
    for node in range(size):
        parents = (
            sorted({node - 1, *rng.choices(range(node), k=2)}) if node % 1000 else []
        )
        weight = rng.randrange(2)
        predecessor = max(parents, key=lambda parent: expected[parent][0], default=None)
        length = weight + (expected[predecessor][0] if parents else 0)
        expected[node] = (
            length,
            predecessor,
            1 + max((expected[parent][2] for parent in parents), default=0),
        )
        nodes.append(("g", node, weight, parents))
    graph = spark.createDataFrame(
        nodes, "graph string, node bigint, weight bigint, parents array<bigint>"
    )
    assert_rows(
        longest_paths(graph, block_size),
        [("g", node, weight, *expected[node]) for _, node, weight, _ in nodes],
    )


@pytest.mark.parametrize("block_size", [40, 20_000])
def test_shortest_hops_with_cycles_within_and_across_blocks(spark, block_size):
    rng = random.Random(3)
    edges = {(node, (node + 1) % 100) for node in range(100)} | {
        (rng.randrange(100), rng.randrange(100)) for _ in range(12)
    }
    sources, expected = [0, 1, 70, 500], []
    for source in sources:
        hops, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for child in [
                child for parent, child in edges if parent == node and child not in hops
            ]:
                hops[child] = hops[node] + 1
                queue.append(child)
        expected += [("g", source, node, count) for node, count in hops.items()]
    result = shortest_hops(
        spark.createDataFrame(
            [("g", source) for source in sources], "graph string, source bigint"
        ),
        spark.createDataFrame(
            [("g", *edge) for edge in edges],
            "graph string, parent bigint, child bigint",
        ),
        block_size,
    )
    assert_rows(result, expected)


SPEC = TableSpec(
    "t",
    {"id": "int", "flag": "smallint", "at": "timestamp_ntz"},
    frozenset({"at"}),
    sort_key=("id",),
)


@pytest.fixture
def unconformed(spark):
    timestamp = datetime(2025, 11, 2, 6, 30, 1, 999_999, timezone.utc)
    rows = [
        (1.0, True, timestamp),
        (1.5, True, None),
        (3e9, False, None),
        (2.0, None, None),
    ]
    return spark.createDataFrame(rows, "id double, flag boolean, at timestamp")


def test_invalid_rows_are_rejected_with_reason(unconformed):
    valid_df, rejected_df = split_valid_and_rejected(unconformed, SPEC)
    assert_rows(valid_df, [(1, 1, datetime(2025, 11, 2, 6, 30, 1))])
    reasons = [
        (1.5, "id is not a valid int"),
        (3e9, "id is not a valid int"),
        (2.0, "flag is null"),
    ]
    assert_rows(rejected_df.select("id", "reject_reason"), reasons)


def test_enforce_schema_raises_on_invalid_rows_and_missing_columns(unconformed):
    with pytest.raises(SparkRuntimeException, match="does not fit the table t"):
        enforce_schema(unconformed, SPEC).collect()
    with pytest.raises(ValueError, match="lacks the columns flag"):
        enforce_schema(unconformed.drop("flag"), SPEC)


@pytest.mark.usefixtures("at_scale")
def test_clustering_sorts_globally_and_splits_hot_key(spark):
    df = cluster_by_sort_key(
        spark.range(3000).selectExpr(
            "int(greatest(id - 2000, 0)) AS id", "id AS other"
        ),
        SPEC,
    )
    ids = [row.id for row in df.collect()]
    assert ids == sorted(ids)
    assert largest_task_share(df) < 0.25


def test_run_metadata_uses_single_utc_timestamp(spark):
    run = Run(
        "prices",
        "run-7",
        datetime(2025, 6, 30, 22, tzinfo=timezone(timedelta(hours=-3))),
    )
    assert_rows(
        with_run_metadata(spark.range(1), run),
        [(0, "prices", date(2025, 7, 1), "run-7", datetime(2025, 7, 1, 1))],
    )
    assert Run("prices").execution_id != Run("prices").execution_id


def test_cross_join_ranges_returns_cartesian_product(spark):
    assert_rows(
        cross_join_ranges(spark, [2, 3, 4]), product(range(2), range(3), range(4))
    )
    assert cross_join_ranges(spark, [5, 0, 2]).count() == 0
    assert cross_join_ranges(spark, [500, 500, 500]).count() == 125_000_000


def test_select_columns_treats_names_literally(spark):
    assert select_columns(spark.range(1).toDF("a.b `c`"), ["a.b `c`"]).columns == [
        "a.b `c`"
    ]


def test_preview_numbers_rows_in_order_and_binds_parameters_as_literals(spark, skewed):
    statement = "SELECT place FROM {rows} WHERE key = :key ORDER BY place DESC"
    assert preview_sql(spark, statement, {"key": "hot"}, 2, rows=skewed).collect() == [
        (1, 1497),
        (2, 1494),
    ]
    # Simulate a SQL injection attempt.
    assert preview_sql(
        spark, statement, {"key": "x' OR '1' = '1"}, rows=skewed
    ).isEmpty()


def test_preview_treats_braces_literally_except_table_placeholders(spark):
    stores = spark.createDataFrame([("A_70001",), ("B_7",)], "store string")
    statement = "SELECT store, '{stores}', '}{' /* it's {0} */ FROM {stores} WHERE store RLIKE '[0-9]{5}'"
    assert preview_sql(spark, statement, stores=stores).collect() == [
        (1, "A_70001", "{stores}", "}{")
    ]
    assert preview_sql(spark, "SELECT '{x}'").collect() == [(1, "{x}")]


def test_short_chain_with_sparse_ids_takes_single_pass(spark):
    ids = [i * 20_000 for i in range(20)]
    chain = [
        (graph, node, 1, ids[:position][-1:])
        for graph in "ab"
        for position, node in enumerate(ids)
    ]
    nodes = spark.createDataFrame(
        chain, "graph string, node bigint, weight bigint, parents array<bigint>"
    )
    edges = nodes.selectExpr("graph", "explode(parents) AS parent", "node AS child")
    with patch(
        "lakegauge.operators.graphs._per_block", wraps=graphs._per_block
    ) as per_block_spy:
        depths = longest_paths(nodes).select("graph", "node", col("depth") - 1)
        hops = shortest_hops(
            nodes.filter("node = 0").selectExpr("graph", "node AS source"), edges
        ).drop("source")
    assert per_block_spy.call_count == 2
    for result in (depths, hops):
        assert_rows(
            result,
            [
                (graph, node, position)
                for graph in "ab"
                for position, node in enumerate(ids)
            ],
        )
