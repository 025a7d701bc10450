"""Duplicate key detection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from lakegauge.functions.expressions import alias_columns
from lakegauge.operators.joins import join_sparse_matches
from lakegauge.quality.analysis import OCCURRENCES, compute_key_frequencies


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``OCCURRENCES`` count."""
    return compute_key_frequencies(df, key_cols).filter(f"{OCCURRENCES} > 1")


def describe_duplicates(
    df: DataFrame, key_cols: Sequence[str], aggregates: Mapping[str, str | Column]
) -> DataFrame:
    """Return duplicate keys with additional aggregates, computed only over the few rows that have those keys."""
    duplicates_df = join_sparse_matches(
        df, find_duplicate_keys(df, key_cols).select(*key_cols), key_cols, "left_semi"
    )
    return duplicates_df.groupBy(*key_cols).agg(
        *alias_columns(occurrences="count(*)", **aggregates)
    )
