"""Test aggregation over more keys than a single task should hold."""

from collections import Counter

import pytest
from pyspark.sql.functions import count

from lakegauge.operators.grouping import aggregate_per_key
from lakegauge.quality.incremental import KeyStateStore
from lakegauge.telemetry.capture import measured
from tests.support import assert_rows, compute_task_totals

pytestmark = pytest.mark.usefixtures("many_groups")


def test_hot_keys_are_counted_exactly_without_task_skew(spark):
    df = spark.range(12_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE id END AS `a.key`"
    )
    with measured(spark) as measurement:
        counts_df = aggregate_per_key(df, ["a.key"], count("*"))
        assert_rows(counts_df, Counter(key for (key,) in df.collect()).items())
    assert compute_task_totals(measurement, "max(shuffle_records_read)")[0] < 1200


def test_key_state_store_distributes_large_batch_across_tasks(spark, tmp_path):
    state_store = KeyStateStore(spark, str(tmp_path), ["id"], "batch")
    with measured(spark) as measurement:
        state_store.add_next(spark.range(0, 8000, 1, 1), 0)
        state_store.add_next(spark.range(6000, 12_000, 1, 1), 1)
    assert_rows(state_store.changes(), [(0, 8000, 8000, 8000), (1, 6000, 4000, 2000)])
    assert compute_task_totals(measurement, "max(records_written)")[0] < 1200
