"""Compute exact quantiles per group without collecting a group's values in a single task."""

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, broadcast, expr, lit, posexplode, row_number

from lakegauge.functions.expressions import alias_columns
from lakegauge.operators.combine import union_by_name
from lakegauge.operators.joins import join_null_safe
from lakegauge.operators.ordered import OrderedGroups, group_sum, sum_preceding
from lakegauge.operators.slices import IS_BOUNDARY
from lakegauge.session import get_shuffle_partitions


class Quantile(NamedTuple):
    """The value of ``column`` at rank ``ceil(share * n)`` among a group's ``n`` values in ascending order."""

    column: str
    share: float


def median(column: str) -> Quantile:
    return Quantile(column, 0.5)


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    mostly_distinct: bool = False,
    **quantiles: Quantile,
) -> DataFrame:
    """Return one row per group with the named quantiles and ``value_count``, ignoring nulls.

    The columns must have a common type. Values are pre-aggregated into counts before sorting. This does not help with
    high-cardinality values, so with ``mostly_distinct`` only large groups are pre-aggregated, and the rest need one
    shuffle instead of three. The result is the same either way.
    """
    columns = list(dict.fromkeys(quantile.column for quantile in quantiles.values()))
    is_candidate = " OR ".join(
        _covers_quantile_rank(probability) for _, probability in quantiles.values()
    )
    aggs = {"value_count": "max(value_count)"} | {
        name: f"max(if(column_no = {columns.index(column)} AND {_covers_quantile_rank(probability)}, value, NULL))"
        for name, (column, probability) in quantiles.items()
    }
    if mostly_distinct:
        parts = _split_groups_by_size(rows, keys, columns)
        return union_by_name(
            _aggregate_sorted(_rank_values(part).filter(is_candidate), keys, aggs)
            for part in parts
        )
    values_df = _unpivot_values(rows, keys, columns)
    groups = OrderedGroups.of(
        _count_values(values_df), [*keys, "column_no"], ["value"], source=values_df
    )
    return (
        _rank_values(groups)
        .filter(is_candidate)
        .groupBy(*keys)
        .agg(*alias_columns(**aggs))
    )


def _unpivot_values(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return rows.select(
        *keys, posexplode(array(*columns)).alias("column_no", "value")
    ).filter("value IS NOT NULL")


def _count_values(values_df: DataFrame) -> DataFrame:
    return values_df.groupBy(*values_df.columns).agg(*alias_columns(copies="count(*)"))


def _rank_values(groups: OrderedGroups) -> DataFrame:
    return groups.with_running(
        smaller=sum_preceding("copies"), value_count=group_sum("copies")
    ).rows


def _split_groups_by_size(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> Iterator[OrderedGroups]:
    """Yield value counts for the large groups, if any, then unaggregated values for the remaining groups.

    All columns of a group go to the same task, so they all count towards the group size, and the partition count
    scales with the number of columns. Ties may be ranked in any order, since each rank still gets the same value.
    """
    rank_keys = [*keys, "column_no"]
    groups = OrderedGroups.of(
        _unpivot_values(rows, keys, columns), keys, ["column_no", "value"]
    )
    if groups.has_cuts:
        yield OrderedGroups(
            _count_values(groups.sliced.filter(IS_BOUNDARY)),
            rank_keys,
            ["value"],
            groups.cuts,
        )
        # Safe to broadcast: there is at most about one large group per task.
        rows = join_null_safe(rows, broadcast(groups.cuts.per_group), keys, "left_anti")
    shuffled = rows.repartition(
        len(columns) * get_shuffle_partitions(rows.sparkSession), *keys
    )
    yield OrderedGroups(
        _unpivot_values(shuffled, keys, columns).withColumn("copies", lit(1)),
        rank_keys,
        ["value"],
        None,
    )


def _aggregate_sorted(
    ranked_df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Aggregate to one row per group. A window reuses the ranking's sort; ``groupBy`` would buffer a task's groups."""
    window = Window.partitionBy(*keys).orderBy("column_no", "value")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_cols = {
        name: expr(aggregate).over(unbounded_window)
        for name, aggregate in aggregates.items()
    }
    numbered_df = ranked_df.select(
        *keys, *alias_columns(_place=row_number().over(window), **agg_cols)
    )
    return numbered_df.filter("_place = 1").drop("_place")


def _covers_quantile_rank(probability: float) -> str:
    """Build a SQL predicate for whether a value's rank range contains the quantile's rank.

    Uses integer arithmetic because ``0.07 * 100`` is not exactly 7 in floating point.
    """
    if not 0 < probability <= 1:
        raise ValueError(
            f"a quantile's share must be above 0 and at most 1, not {probability}"
        )
    numerator, denominator = Fraction(str(probability)).as_integer_ratio()
    return f"(value_count * {numerator} + {denominator - 1}) div {denominator} BETWEEN smaller + 1 AND smaller + copies"
