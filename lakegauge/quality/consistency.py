"""Detect values that are individually valid but inconsistent with the rest of the table."""

from pyspark.sql import DataFrame

from lakegauge.functions.expressions import alias_columns, quoted
from lakegauge.operators.joins import join_per_key
from lakegauge.sources.scratch import materialize


def find_minority_values(
    df: DataFrame, key_col: str, value_col: str, source_col: str
) -> DataFrame:
    """Find violations of the functional dependency ``key_col`` -> ``value_col``.

    Returns each key-value pair whose value is not the most common one for its key, with the pair's ``row_count`` and
    distinct source count (``sources``), the most common value (``usual_value``, the smallest on ties) and that value's
    row count (``usual_rows``). Rows with a null key or value are ignored.
    """
    grouped = df.dropna(subset=[quoted(key_col), quoted(value_col)]).groupBy(
        quoted(key_col), quoted(value_col)
    )
    counts_df = materialize(
        grouped.agg(
            *alias_columns(
                row_count="count(*)", sources=f"count(DISTINCT {quoted(source_col)})"
            )
        )
    )
    return join_per_key(
        counts_df, _get_most_common_values(counts_df, key_col, value_col), [key_col]
    ).filter(f"{quoted(value_col)} != usual_value")


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find strings in a column that differ from a more common one only in case, surrounding spaces or Unicode form.

    These variants split one key into several, which hides duplicates from a uniqueness check.
    """
    counts_df = (
        df.dropna(subset=[quoted(column)])
        .groupBy(quoted(column))
        .agg(*alias_columns(row_count="count(*)"))
    )
    spellings_df = counts_df.select(
        "*", *alias_columns(_word=f"collate(trim({quoted(column)}), 'UNICODE_CI')")
    )
    variants_df = spellings_df.join(
        _get_most_common_values(spellings_df, "_word", column), "_word"
    )
    return variants_df.drop("_word").filter(f"{quoted(column)} != usual_value")


def _get_most_common_values(
    counts_df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return the most common value for each key that has more than one distinct value."""
    return (
        counts_df.groupBy(quoted(key_col))
        .agg(
            *alias_columns(
                _values="count(*)",
                _usual=f"min(struct(-row_count AS rank, {quoted(value_col)} AS value))",
            )
        )
        .filter("_values > 1")
        .select(
            quoted(key_col),
            *alias_columns(usual_value="_usual.value", usual_rows="-_usual.rank"),
        )
    )
