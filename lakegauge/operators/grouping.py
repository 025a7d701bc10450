"""Aggregation on keys of any cardinality, with a bounded number of groups per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from lakegauge.functions.expressions import quoted
from lakegauge.operators.combine import union_by_name
from lakegauge.operators.gathering import (
    estimate_cardinalities,
    fits_in_one_task,
    repartition_and_split_hot_keys,
)
from lakegauge.operators.relational import is_small


def aggregate_per_key(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``groupBy(key).agg(aggregates)``, limiting each task to roughly ``GROUPS_PER_TASK`` groups.

    For a large table, this eagerly scans the key columns up to twice to choose a plan.
    """
    splits = [df]
    if not df.isStreaming and not is_small(df):
        n_rows, (n_groups,) = estimate_cardinalities(df, [key])
        if not fits_in_one_task(n_groups):
            splits = repartition_and_split_hot_keys(df, key, n_rows, n_groups)
    return union_by_name(
        split.groupBy(*map(quoted, key)).agg(*aggregates)
        for split in splits
        if split is not None
    )
