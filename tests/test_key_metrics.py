"""Test key metrics on a table with more keys than a single task should hold."""

from pyspark.sql.functions import spark_partition_id

from lakegauge.quality import Distinctness, Uniqueness, measure
from lakegauge.quality.analysis import compute_key_frequencies
from tests.support import assert_rows


def test_keys_from_one_large_partition_are_counted_across_tasks(spark, many_groups):
    df = spark.range(0, 10_000, 1, 1).selectExpr(
        "id % 8000 AS code", "nullif(id % 2, 0) AS kind"
    )
    keys_per_task = (
        compute_key_frequencies(df, df.columns)
        .select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert max(key_count for _, key_count in keys_per_task.collect()) < 1200
    assert_rows(
        measure(df, {"once": Uniqueness(df.columns), "keys": Distinctness(df.columns)}),
        [(0.6, 0.8)],
    )
