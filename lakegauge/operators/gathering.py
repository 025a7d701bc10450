"""Repartitioning ahead of high-cardinality aggregations, where there are nearly as many groups as rows.

Spark runs a partial aggregation in each map task. When few rows share a group, this saves nothing and the task buffers
or spills its entire input. Once rows are partitioned by a subset of the grouping columns, any key containing that
subset needs no further shuffle, and the number of tasks can scale with the number of groups.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from lakegauge.functions.expressions import alias_columns, quoted, unique_column_name
from lakegauge.operators.hot_keys import MAX_TASKS
from lakegauge.operators.joins import join_null_safe
from lakegauge.sources.scratch import materialize

# A task aggregates this many groups in a few hundred megabytes.
GROUPS_PER_TASK = 1_500_000

# Cardinality is estimated from a hash-based sample of one in this many keys.
_ONE_KEY_IN = 1024

_SAMPLES_PER_HOT_KEY = 100

_FIXED_WIDTH_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)


def fits_in_one_task(n_groups: float) -> bool:
    """Return whether a single task can hold this many groups, in which case repartitioning is not worthwhile."""
    return n_groups <= GROUPS_PER_TASK


def estimate_cardinalities(
    df: DataFrame, keys: Sequence[Sequence[str]]
) -> tuple[int, list[int]]:
    """Return the row count and each key's approximate distinct count. The estimates are only meant for task sizing."""
    hash_exprs = ", ".join(f"xxhash64({', '.join(map(quoted, key))})" for key in keys)
    sample_df = df.selectExpr(
        f"posexplode(array({hash_exprs})) AS (place, hashed)"
    ).filter(f"hashed % {_ONE_KEY_IN} = 0")
    distinct_counts = dict(sample_df.distinct().groupBy("place").count().collect())
    n_rows = df.count()
    return n_rows, [
        min(distinct_counts.get(index, 0) * _ONE_KEY_IN, n_rows)
        for index in range(len(keys))
    ]


def repartition_and_split_hot_keys(
    df: DataFrame, key: Sequence[str], n_rows: int, n_groups: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with hot keys. The latter is None if no key is hot.

    Regular rows are repartitioned by key into enough partitions for ``n_groups`` groups. A key is hot if sampling shows
    it has more than one task's share of the ``n_rows`` rows. Hot-key rows are not repartitioned, leaving them to
    Spark's usual partial aggregation. No key appears in both outputs.
    """
    key_cols = [quoted(name) for name in key]
    count_col = unique_column_name("_size", df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        parallelism * math.ceil(n_groups / GROUPS_PER_TASK / parallelism), MAX_TASKS
    )
    sample_df = df.select(*key_cols).sample(
        fraction=min(1.0, _SAMPLES_PER_HOT_KEY * n_partitions / n_rows), seed=0
    )
    key_counts_df = sample_df.groupBy(*key_cols).agg(count("*").alias(count_col))
    # Materialize so that both outputs see the same hot keys. There is at most about one per partition.
    hot_keys_df = materialize(
        key_counts_df.filter(f"{count_col} > {_SAMPLES_PER_HOT_KEY}").drop(count_col)
    )
    if hot_keys_df.isEmpty():
        return df.repartition(n_partitions, *key_cols), None
    regular_df, skewed_df = (
        join_null_safe(df, broadcast(hot_keys_df), key, how)
        for how in ("left_anti", "left_semi")
    )
    return regular_df.repartition(n_partitions, *key_cols), skewed_df


def hash_wide_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, replacing variable-width values with a 128-bit fingerprint. Nulls are preserved."""
    select_exprs = {}
    for name, field in zip(columns, df.select(*map(quoted, columns)).schema):
        value = quoted(name)
        fingerprint = f"if({value} IS NULL, NULL, struct(xxhash64('low', {value}), xxhash64('high', {value})))"
        select_exprs[name] = (
            value if isinstance(field.dataType, _FIXED_WIDTH_TYPES) else fingerprint
        )
    return df.select(*alias_columns(**select_exprs))
