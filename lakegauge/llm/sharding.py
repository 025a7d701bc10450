"""Hilbert curve sharding over multiple metadata columns, using only built-in Spark functions.

The curve preserves locality, so a contiguous range of it covers a small bounding box. A reader that filters on any of
the dimensions can therefore skip most files using their min/max statistics.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
)

from lakegauge.functions.expressions import column, alias_columns, unique_column_name
from lakegauge.llm.columns import array_literal, bucket_index, bind_once
from lakegauge.llm.ordering import (
    materialize_with_row_ids,
    with_rank,
    with_exclusive_prefix_sum,
)

MAX_BITS = 16


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_breakers: Sequence[str] = (),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's contiguous zero-based position within its shard.

    Each dimension (a numeric, string or datetime column) is bucketed by exact quantiles into ``2 ** bits`` cells, with
    nulls in the lowest. Rows are sorted by curve index and ``tie_breakers``, then split into shards whose sizes differ
    by at most one, even when many rows are equal. Remaining ties are broken arbitrarily. If there are fewer rows than
    shards, some shards are empty.
    """
    if (
        n_shards < 1
        or not 1 <= bits <= MAX_BITS
        or not 1 <= len(dimensions) * bits <= 62
    ):
        raise ValueError(
            f"give at least one shard and dimension, up to {MAX_BITS} bits for each and up to 62 in all"
        )
    row_id_col = unique_column_name("row_id", df)
    rank_col = unique_column_name("rank", df)
    materialized_df = materialize_with_row_ids(df, row_id_col)
    n_rows = max(materialized_df.count(), 1)
    indexed_df = materialized_df.withColumn(
        "curve_index",
        hilbert_index(_quantile_cells(materialized_df, dimensions, n_rows, bits), bits),
    )
    ranked_df = with_rank(
        indexed_df, ["curve_index", *map(column, tie_breakers), row_id_col], rank_col
    )
    sharded_df = ranked_df.withColumn(
        "shard", expr(f"int({rank_col} * {n_shards:d} div {n_rows}L)")
    )
    first_rank = f"(shard * {n_rows}L + {n_shards - 1}) div {n_shards}"
    return sharded_df.withColumn("slot", expr(f"{rank_col} - {first_rank}")).drop(
        row_id_col, rank_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one Parquet partition per shard to a new ``path``. Rows are already in curve order, avoiding a shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard pruning statistics: ``n_rows`` and the ``min_`` and ``max_`` of every dimension."""
    agg_funcs = {"min": F.min, "max": F.max}
    bounds = {
        f"{stat}_{name}": agg_func(column(name))
        for name in dimensions
        for stat, agg_func in agg_funcs.items()
    }
    return sharded_df.groupBy("shard").agg(*alias_columns(n_rows="count(*)", **bounds))


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point whose coordinates have ``bits`` bits each.

    Starting from the most significant bit, each level selects an orthant of the current hypercube. Reflected and
    rotated into the curve's orientation, that orthant is the Gray code of the next index digit (Hamilton, "Compact
    Hilbert Indices", 2006).
    """
    n_dims = len(coordinates)

    def rotate_left(value: Column, shift: Column) -> Column:
        return (
            _shift_left(value, shift)
            .bitwiseOR(_shift_right(value, n_dims - shift))
            .bitwiseAND(2**n_dims - 1)
        )

    def update_state(state: Column, digit: Column) -> Column:
        even = greatest(digit - 1, lit(0)).bitwiseAND(-2)
        entry_point = even.bitwiseXOR(shiftright(even, 1))
        rotation_delta = when(digit == 0, 1).otherwise(
            bit_count((even + 1).bitwiseXOR(even + 2))
        )
        return struct(
            *alias_columns(
                index=shiftleft(state["index"], n_dims) + digit,
                mirror=state["mirror"].bitwiseXOR(
                    rotate_left(entry_point, state["rotation"])
                ),
                rotation=(state["rotation"] + rotation_delta) % n_dims,
            )
        )

    def encode_level(state: Column, orthant: Column) -> Column:
        gray_code = rotate_left(
            orthant.bitwiseXOR(state["mirror"]), n_dims - state["rotation"]
        )
        digit = bind_once(
            gray_code,
            lambda gray: reduce(
                Column.bitwiseXOR, (shiftright(gray, shift) for shift in range(n_dims))
            ),
        )
        return bind_once(digit, lambda bound_digit: update_state(state, bound_digit))

    def get_orthants(point: Column) -> Column:
        def get_orthant(level: Column) -> Column:
            return sum(
                _shift_right(point[axis], level).bitwiseAND(1) * 2**axis
                for axis in range(n_dims)
            )

        return transform(sequence(lit(bits - 1), lit(0)), get_orthant)

    initial_state = expr("struct(0L AS index, 0L AS mirror, 0 AS rotation)")
    return aggregate(
        bind_once(array(*coordinates).cast("array<bigint>"), get_orthants),
        initial_state,
        encode_level,
    )["index"]


def _shift_left(value: Column, shift: Column) -> Column:
    return call_function("shiftleft", value, shift)


def _shift_right(value: Column, shift: Column) -> Column:
    return call_function("shiftright", value, shift)


def _quantile_cells(
    df: DataFrame, dimensions: Sequence[str], n_rows: int, bits: int
) -> list[Column]:
    """Return one expression per dimension that maps a value to the quantile cell containing its midrank."""
    value_cols = [f"value_{axis}" for axis in range(len(dimensions))]
    exploded_df = df.select(
        *map(column, dimensions), expr(f"explode(sequence(0, {len(dimensions) - 1}))")
    )
    axis_values = [
        when(col("axis") == axis, col(name)).alias(name)
        for axis, name in enumerate(value_cols)
    ]
    histogram_df = (
        exploded_df.toDF(*value_cols, "axis")
        .groupBy("axis", *axis_values)
        .agg(*alias_columns(copies="count(*)"))
    )
    ranked_df = with_exclusive_prefix_sum(
        histogram_df, ["axis", *value_cols], col("copies"), "earlier"
    )
    cell_expr = f"(earlier - axis * {n_rows}L + copies div 2) * {2**bits} div {n_rows}L"
    # Collects at most 2 ** bits rows per dimension: the minimum value of each cell.
    lower_bounds = (
        ranked_df.dropna(how="all", subset=value_cols)
        .groupBy("axis", *alias_columns(cell=cell_expr))
        .agg(
            coalesce(*(F.min(name).cast("string") for name in value_cols)).alias(
                "least"
            )
        )
        .collect()
    )

    def bucketize(axis: int, name: str) -> Column:
        axis_bounds = sorted(bound for bound in lower_bounds if bound.axis == axis)
        bucket = bucket_index(
            column(name),
            [bound.least for bound in axis_bounds],
            df.select(column(name)).dtypes[0][1],
        )
        return get(
            array_literal([0, *(bound.cell for bound in axis_bounds)], "bigint"), bucket
        )

    return [bucketize(axis, name) for axis, name in enumerate(dimensions)]
