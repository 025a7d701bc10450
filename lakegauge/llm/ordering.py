"""Global ranks and prefix sums that avoid moving the whole table into a single partition.

The table is range-partitioned, sorted and materialized, so downstream stages and task retries see the same partition
boundaries. Only one total per partition is collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from lakegauge.llm.columns import array_literal
from lakegauge.sources.scratch import materialize

# monotonically_increasing_id stores the row offset in this many low bits and the partition id in the upper bits.
_ROW_OFFSET_BITS = 33


def materialize_with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique row id and materialize. As the last sort key, the id spreads tied rows across range partitions."""
    return materialize(df.withColumn(name, monotonically_increasing_id()))


def with_rank(df: DataFrame, sort_keys: Sequence[Column | str], name: str) -> DataFrame:
    """Add a consecutive zero-based rank by ``sort_keys``. ``df`` is scanned twice, first to sample range boundaries."""
    sorted_df = _sort_with_row_ids(df, sort_keys, name)
    row_offset = col(name).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return sorted_df.withColumn(
        name, _partition_offset(sorted_df, name, lit(1)) + row_offset
    )


def with_exclusive_prefix_sum(
    df: DataFrame, sort_keys: Sequence[Column | str], weight: Column, name: str
) -> DataFrame:
    """Add the sum of the integer column ``weight`` over all preceding rows, ordered by ``sort_keys``."""
    sorted_df = _sort_with_row_ids(df, sort_keys, name)
    partition_window = Window.partitionBy(shiftright(name, _ROW_OFFSET_BITS)).orderBy(
        name
    )
    local_prefix_sum = F.sum(weight).over(partition_window) - weight
    return sorted_df.withColumn(
        name, _partition_offset(sorted_df, name, weight) + local_prefix_sum
    )


def _sort_with_row_ids(
    df: DataFrame, sort_keys: Sequence[Column | str], name: str
) -> DataFrame:
    return materialize_with_row_ids(
        df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys), name
    )


def _partition_offset(
    sorted_df: DataFrame, row_id_column: str, weight: Column
) -> Column:
    partition_id = shiftright(row_id_column, _ROW_OFFSET_BITS).cast("int")
    totals = dict(sorted_df.groupBy(partition_id).agg(F.sum(weight)).collect())
    ordered_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    return get(
        array_literal(list(accumulate(ordered_totals, initial=0)), "bigint"),
        partition_id,
    )
