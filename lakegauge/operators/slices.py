"""Range partition groups that are too large for one task into slices of consecutive rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from lakegauge.operators.hot_keys import plan_salting
from lakegauge.operators.joins import join_null_safe
from lakegauge.sources.scratch import materialize

IS_BOUNDARY = "_is_cut"
SLICE = "_slice"

# Slices are assigned to tasks by hash, so each task needs several of them to balance the load.
_SLICES_PER_TASK = 8

_BOUNDARIES = "_cuts"


@dataclass(frozen=True)
class SliceBoundaries:
    """The sorted ``order`` values that separate consecutive slices of each large group."""

    per_group: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    most_per_group: int

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``IS_BOUNDARY`` (whether the row's group is sliced) and ``SLICE`` (its slice index in sort order)."""
        # Safe to broadcast: at most about _SLICES_PER_TASK * MAX_TASKS boundaries in total, regardless of table size.
        sliced_df = join_null_safe(df, broadcast(self.per_group), self.keys, "left")
        sliced_df = sliced_df.withColumns(
            {IS_BOUNDARY: col(_BOUNDARIES).isNotNull(), SLICE: lit(0)}
        )
        # Binary search for the number of boundaries before the row, resolving one bit per iteration.
        for bit in reversed(range(self.most_per_group.bit_length())):
            candidate = col(SLICE) + 2**bit
            is_past_boundary = get(_BOUNDARIES, candidate - 1) < struct(*self.order)
            sliced_df = sliced_df.withColumn(
                SLICE, when(is_past_boundary, candidate).otherwise(col(SLICE))
            )
        return sliced_df.drop(_BOUNDARIES)


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SliceBoundaries | None:
    """Return slice boundaries for groups that exceed one task's share of rows, or None if no group does."""
    plan = plan_salting(df, keys, _SLICES_PER_TASK)
    if plan is None:
        return None
    # Materialize so that every step that slices the rows sees the same boundaries, even across task retries.
    boundaries_df = materialize(
        plan.sample(df.select(*keys, *order_by))
        .withColumn(
            "_place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(col("_place") % plan.samples == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order_by))).alias(_BOUNDARIES))
        .filter(size(_BOUNDARIES) >= _SLICES_PER_TASK)
    )
    # The size of the largest group is an estimate, so let the binary search cover twice as many boundaries.
    return SliceBoundaries(boundaries_df, keys, order_by, most_per_group=2 * plan.most)
