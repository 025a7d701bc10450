"""Column profiling: null counts, distinct counts, numeric ranges and string lengths."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when
from pyspark.sql.types import NumericType, StringType, StructField

from lakegauge.functions.expressions import column, is_finite, alias_columns
from lakegauge.operators.combine import union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one profile row per column with exact counts. Numeric statistics exclude NaN and infinite values.

    Each column is scanned and aggregated separately, so a columnar table is read once in total and only each column's
    distinct values are shuffled.
    """
    return union_by_name(_profile_column(df, field) for field in df.schema)


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    is_numeric = isinstance(field.dataType, NumericType)
    is_string = isinstance(field.dataType, StringType)
    value_counts_df = (
        df.groupBy(column(field.name).alias("value"))
        .agg(*alias_columns(copies="count(*)"))
        .withColumns(
            {
                "number": (
                    when(is_finite("value"), expr("double(value)"))
                    if is_numeric
                    else expr("double(NULL)")
                ),
                "length": expr("length(value)" if is_string else "int(NULL)"),
            }
        )
    )
    return value_counts_df.agg(
        *alias_columns(
            column_name=lit(field.name),
            null_count="nvl(sum(copies) FILTER (WHERE value IS NULL), 0)",
            distinct_count="count(value)",
            once_count="count_if(value IS NOT NULL AND copies = 1)",
            top_count="nvl(max(copies) FILTER (WHERE value IS NOT NULL), 0)",
            min_number="min(number)",
            max_number="max(number)",
            mean_number="sum(number * copies) / sum(copies) FILTER (WHERE number IS NOT NULL)",
            min_length="min(length)",
            max_length="max(length)",
        )
    )
