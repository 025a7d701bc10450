"""Approximate metrics from bounded-size sketches, for tables where exact key counts are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from lakegauge.functions.expressions import alias_columns, quoted
from lakegauge.operators.combine import union_by_name
from lakegauge.operators.frequent import find_heavy_hitters
from lakegauge.quality.analysis import drop_null_keys

# 2^14 registers use at most 16 KB and give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# A ratio estimated from this many sampled keys has a standard error of at most 0.002.
SUMMARY_KEYS = 250_000

_HASH_SPACE_SIZE = 2**62


def build_hll_sketches(
    df: DataFrame, column: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the non-null count and a HyperLogLog sketch of an integer or string column for each group."""
    grouped = df.filter(f"{quoted(column)} IS NOT NULL").groupBy(*group_cols)
    return grouped.agg(
        *alias_columns(
            value_count="count(*)",
            sketch=f"hll_sketch_agg({quoted(column)}, {HLL_LOG_REGISTERS})",
        )
    )


def roll_up_distinctness(
    sketches_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge sketches to estimate distinctness at each rollup level. ``rolled_up`` counts the rolled-up columns."""
    rollup_df = sketches_df.rollup(*group_cols).agg(
        *alias_columns(
            rolled_up="bit_count(grouping_id())",
            value_count="sum(value_count)",
            distinct_estimate="greatest(1, least(hll_sketch_estimate(hll_union_agg(sketch)), sum(value_count)))",
        )
    )
    return rollup_df.withColumn("distinctness", expr("distinct_estimate / value_count"))


def estimate_key_metrics(
    df: DataFrame, key_cols: Sequence[str], sample_size: int = SUMMARY_KEYS
) -> DataFrame:
    """Return the exact ``keyed_rows`` count with estimates of the key's ``uniqueness`` and ``distinctness``.

    Keys are sampled from a hash range expected to contain at most ``sample_size`` of them. All rows with the same key
    have the same hash, so sampled keys keep their true frequencies and the estimates are unbiased and deterministic.
    Tables with fewer than ``sample_size`` rows are counted exactly.
    """
    keyed_df = drop_null_keys(df, key_cols)
    row_count = keyed_df.count()
    sample_fraction = min(1.0, sample_size / max(row_count, 1))
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the isnull flags.
    hash_args = ", ".join(
        f"{quoted(name)}, isnull({quoted(name)})" for name in key_cols
    )
    frequencies_df = (
        keyed_df.selectExpr(
            f"pmod(xxhash64({hash_args}), {_HASH_SPACE_SIZE}) AS key_hash"
        )
        .filter(f"key_hash < {int(sample_fraction * _HASH_SPACE_SIZE)}")
        .groupBy("key_hash")
        .agg(*alias_columns(occurrences="count(*)"))
    )

    def build_ratio(count_expr: str) -> str:
        return (
            f"least(1D, {count_expr} / {sample_fraction * row_count!r}D)"
            if row_count
            else "double(NULL)"
        )

    estimates = alias_columns(
        uniqueness=build_ratio("count_if(occurrences = 1)"),
        distinctness=build_ratio("count(*)"),
    )
    return frequencies_df.agg(*alias_columns(keyed_rows=f"{row_count}L"), *estimates)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each column's non-null values that occur in at least about ``min_support`` of rows, with count estimates."""
    return union_by_name(
        find_heavy_hitters(df, quoted(name), min_support)
        .filter("item IS NOT NULL")
        .select(
            *alias_columns(
                column_name=lit(name), value_text="string(item)", count_estimate="count"
            )
        )
        for name in columns
    )
