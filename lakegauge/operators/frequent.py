"""Single-pass heavy hitter detection in bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, spark_partition_id

from lakegauge.functions.expressions import alias_columns

# Number of intermediate tasks that merge the per-partition sketches before the final single-task merge.
_MERGE_TASKS = 256


def find_heavy_hitters(df: DataFrame, value_expr: str, min_share: float) -> DataFrame:
    """Return a SQL expression's frequent values, including null, as ``item`` with estimated ``count`` and ``share``.

    The count error is less than ``min_share / 10`` times the row count, so no value with at least ``min_share`` is
    missed and none below ``0.8 * min_share`` is reported.
    """
    tolerance = min_share / 10
    # A frequent-items sketch that tracks n items has an error of at most 2.7 / n times the row count.
    max_items_tracked = math.ceil(3 / tolerance)
    top_k = math.ceil(1 / (min_share - 2 * tolerance))
    return (
        df.groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(
            *alias_columns(
                row_count="count(*)",
                sketch=f"approx_top_k_accumulate({value_expr}, {max_items_tracked})",
            )
        )
        # Unlike a global aggregate, grouping by a constant yields no group on empty input, so no sketch is merged.
        .groupBy(lit(True))
        .agg(
            *alias_columns(
                row_count="sum(row_count)",
                top=f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})",
            )
        )
        .select("row_count", inline("top"))
        .select("item", "count", *alias_columns(share="count / row_count"))
        .filter(col("share") >= min_share - tolerance)
    )
