"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task, so large groups are first range partitioned into slices.
Windows run within each slice, and the carry-over from the group's earlier slices is joined back in. A table without
large groups costs no more than a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, flatten, lead, lit, struct

from lakegauge.functions.expressions import alias_columns
from lakegauge.operators.joins import join_null_safe
from lakegauge.operators.slices import (
    IS_BOUNDARY,
    SLICE,
    SliceBoundaries,
    find_slice_boundaries,
)

# Merges two SQL expressions: the slice-local value and the nullable carry-over from other slices.
CombineFn = Callable[[str, str], str]

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of the SQL expression ``value`` over a window frame within each row's group."""

    value: str
    aggregate: Callable[[Column | str], Column]
    frame: tuple[int, int]
    combine: CombineFn


def sum_preceding(expr: str) -> WindowAggregate:
    """Return the sum over the group's preceding rows, or 0 for the first row."""
    return WindowAggregate(
        expr,
        F.sum,
        _PRECEDING_FRAME,
        lambda local, carry: f"nvl({local}, 0) + nvl({carry}, 0)",
    )


def max_preceding(expr: str) -> WindowAggregate:
    """Return the maximum over the group's preceding rows, or null for the first row."""
    return WindowAggregate(
        expr,
        F.max,
        _PRECEDING_FRAME,
        lambda local, carry: f"greatest({local}, {carry})",
    )


def group_sum(expr: str) -> WindowAggregate:
    """Return the sum over the entire group."""
    return WindowAggregate(
        expr,
        F.sum,
        _UNBOUNDED_FRAME,
        lambda local, carry: f"coalesce({carry}, {local})",
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``, which together must uniquely identify a row."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: SliceBoundaries | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        source: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Detect and slice large groups, scanning the key and sort columns up to twice.

        If ``df`` is an aggregate, pass its input as ``source``, which can be scanned without a shuffle.
        """
        boundaries = find_slice_boundaries(
            df if source is None else source, keys, order_by
        )
        return cls(
            boundaries.apply(df) if boundaries else df, keys, order_by, boundaries
        )

    @property
    def has_cuts(self) -> bool:
        return self.cuts is not None

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(IS_BOUNDARY, SLICE)

    def with_running(self, **aggregates: WindowAggregate) -> "OrderedGroups":
        """Add running aggregates. Chained calls can reference columns added by earlier calls."""
        local_cols, slice_aggs, carry_cols = {}, {}, {}
        for name, spec in aggregates.items():
            slice_aggs[name] = spec.aggregate(F.expr(spec.value))
            local_cols[name] = slice_aggs[name].over(
                self._in_slice().rowsBetween(*spec.frame)
            )
            carry_cols[name] = spec.aggregate(name).over(
                self._across_slices().rowsBetween(*spec.frame)
            )

        def compute_carry(sliced_df: DataFrame) -> DataFrame:
            return (
                sliced_df.groupBy(*self.keys, SLICE)
                .agg(*alias_columns(**slice_aggs))
                .withColumns(carry_cols)
            )

        return self._extended(
            local_cols,
            compute_carry,
            {name: spec.combine for name, spec in aggregates.items()},
        )

    def with_preceding(self, name: str, expr: str, count: int) -> "OrderedGroups":
        """Add an array of the non-null values of ``expr`` from up to ``count`` preceding rows, oldest first."""
        preceding = collect_list(F.expr(expr)).over(
            self._in_slice().rowsBetween(-count, -1)
        )

        def take_last(array_expr: str) -> str:
            return f"slice({array_expr}, greatest(size({array_expr}) - {count - 1}, 1), {count})"

        def compute_carry(sliced_df: DataFrame) -> DataFrame:
            is_last = lead(lit(False), default=True).over(self._in_slice())
            last_rows = sliced_df.withColumns(
                {name: preceding, "_is_last": is_last}
            ).filter("_is_last")
            tails = collect_list(F.expr(take_last(f"array_append({name}, {expr})")))
            return last_rows.withColumn(
                name, flatten(tails.over(self._across_slices().rowsBetween(-count, -1)))
            )

        def combine(local: str, carry: str) -> str:
            return take_last(f"concat(nvl({carry}, array()), {local})")

        return self._extended({name: preceding}, compute_carry, {name: combine})

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(
            *self.keys, *([IS_BOUNDARY, SLICE] if self.has_cuts else [])
        ).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def _extended(
        self,
        local_cols: Mapping[str, Column],
        carry_fn: Callable[[DataFrame], DataFrame],
        combine: Mapping[str, CombineFn],
    ) -> "OrderedGroups":
        """Add ``local_cols``, combining each with its slice's carry-over column of the same name from ``carry_fn``."""
        df = self.sliced.withColumns(dict(local_cols))
        carry_exprs = {
            name: f"_carried.{name}" if self.has_cuts else "NULL" for name in local_cols
        }
        if self.has_cuts:
            carry = carry_fn(self.sliced.filter(IS_BOUNDARY)).select(
                *self.keys, SLICE, struct(*local_cols).alias("_carried")
            )
            # Safe to broadcast: one row per slice of a large group, so it is as small as the slice boundaries.
            df = join_null_safe(df, broadcast(carry), [*self.keys, SLICE], "left")
        combined_cols = {
            name: F.expr(combine[name](name, carry_exprs[name])) for name in local_cols
        }
        return replace(self, sliced=df.withColumns(combined_cols).drop("_carried"))
