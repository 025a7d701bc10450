"""Operators that combine multiple DataFrames without a join."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from lakegauge.functions.expressions import alias_columns, quoted


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(
    summaries: Sequence[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Merge DataFrames with unique keys and disjoint non-key columns into one row per key.

    Equivalent to a null-safe full outer join, but takes a single shuffle regardless of the number of inputs.
    """
    if len(summaries) == 1:
        return summaries[0]
    unioned_df = union_by_name(summaries)
    aggregates = {
        name: f"max({quoted(name)})" for name in unioned_df.columns if name not in keys
    }
    return unioned_df.groupBy(*map(quoted, keys)).agg(*alias_columns(**aggregates))
