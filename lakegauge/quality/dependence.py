"""Measure pairwise column dependence to identify redundant columns and candidate constraints."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
)

from lakegauge.functions.expressions import alias_columns
from lakegauge.operators.combine import merge_summaries, union_by_name
from lakegauge.operators.gathering import (
    estimate_cardinalities,
    fits_in_one_task,
    repartition_and_split_hot_keys,
    hash_wide_columns,
)
from lakegauge.operators.relational import (
    is_small,
    select_columns,
    repartition_if_small,
)
from lakegauge.sources.tables import create_metadata_df

# The distributions computed per pair: the joint distribution and the marginal of each column.
_SIDES = ("both", "first", "second")

_HALVES = ("low", "high")

# Maps a pair ID to its two column names.
_Pairs = Mapping[int, tuple[str, str]]


def compute_pairwise_dependence(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute entropies (in nats) and mutual information per column pair, over rows where both columns are non-null.

    ``first_determines`` is the largest fraction of those rows that can be retained such that the first column
    functionally determines the second; ``second_determines`` is the reverse. The metrics are null for a pair with no
    such rows.

    Low-cardinality pairs are counted in a single scan. The remaining pairs share one shuffle per high-cardinality
    column. Strings are shuffled as 128-bit fingerprints and rows with a hot key are only ever aggregated, so the
    computation is robust to both long strings and skew.
    """
    pairs = list(combinations(columns, 2))
    if not pairs:
        raise ValueError("give at least two columns")
    labels = [
        {"pair": pair_id, "first_column": pair[0], "second_column": pair[1]}
        for pair_id, pair in enumerate(pairs)
    ]
    labels_df = create_metadata_df(
        df.sparkSession, labels, "pair int, first_column string, second_column string"
    )
    stats_by_pair = _summarize_distributions(
        union_by_name(_compute_joint_counts(df, columns))
    ).groupBy("pair")
    side_exprs = {
        side: f"max(struct(size, entropy, kept)) FILTER (WHERE side = '{side}')"
        for side in _SIDES
    }
    mutual_info = "first.entropy + second.entropy - both.entropy"
    return merge_summaries(
        [labels_df, stats_by_pair.agg(*alias_columns(**side_exprs))], ["pair"]
    ).select(
        "first_column",
        "second_column",
        *alias_columns(
            row_count="nvl(both.size, 0)",
            first_entropy="first.entropy",
            second_entropy="second.entropy",
            mutual_information=f"if({mutual_info} < 0 OR least(first.entropy, second.entropy) = 0, 0, {mutual_info})",
            first_determines="first.kept / first.size",
            second_determines="second.kept / second.size",
        ),
    )


def _compute_joint_counts(df: DataFrame, columns: Sequence[str]) -> Iterator[DataFrame]:
    """Yield disjoint DataFrames with the row count (``copies``) of each value combination in each ``pair``."""
    aliases = {name: f"value_{index}" for index, name in enumerate(columns)}
    selected_df = select_columns(df, list(aliases)).toDF(*aliases.values())
    hashed_df = hash_wide_columns(selected_df, selected_df.columns)
    pairs = dict(enumerate(combinations([aliases[name] for name in columns], 2)))
    if is_small(df):
        yield _count_pairs(_encode_as_halves(repartition_if_small(hashed_df)), pairs)
        return
    total_rows, cardinalities = estimate_cardinalities(
        hashed_df, [*pairs.values(), *([name] for name in hashed_df.columns)]
    )
    # Partition each pair by the column whose distinct values take more space, as the other is replicated to every task.
    distinct_sizes = {
        field.name: cardinality * len(_build_encoding_exprs(field))
        for field, cardinality in zip(hashed_df.schema, cardinalities[len(pairs) :])
    }
    pairs_by_column = defaultdict(dict)
    for pair_id, pair in pairs.items():
        pairs_by_column[
            (
                None
                if fits_in_one_task(cardinalities[pair_id] * len(pairs))
                else max(pair, key=distinct_sizes.get)
            )
        ][pair_id] = pair
    if low_cardinality_pairs := pairs_by_column.pop(None, None):
        yield _count_pairs(_encode_as_halves(hashed_df), low_cardinality_pairs)
    for name, column_pairs in pairs_by_column.items():
        # A task holds every combination for its values, so partial aggregation also reduces the per-value totals to
        # one row each before the shuffle.
        non_null_df = hash_wide_columns(
            selected_df.filter(f"{name} IS NOT NULL"), selected_df.columns
        )
        split_dfs = repartition_and_split_hot_keys(
            _encode_as_halves(non_null_df),
            [f"low_{name}"],
            total_rows,
            sum(cardinalities[pair_id] for pair_id in column_pairs),
        )
        yield from (
            _count_pairs_with_shared_column(split_df, column_pairs, name)
            for split_df in split_dfs
            if split_df is not None
        )


def _build_encoding_exprs(field: StructField) -> list[str]:
    """Build SQL that encodes a column returned by ``hash_wide_columns`` as one or two 64-bit integers.

    IDs and dates are left unhashed because, unlike hashes, they compress well.
    """
    name, data_type = field.name, field.dataType
    if isinstance(data_type, StructType):
        return [f"{name}.{half}" for half in data_type.names]
    if isinstance(data_type, (BooleanType, IntegralType)):
        return [f"bigint({name})"]
    if isinstance(data_type, DateType):
        return [f"bigint(unix_date({name}))"]
    # xxhash64 is collision-free for values of up to 64 bits, and only decimals can be wider.
    halves = _HALVES if isinstance(data_type, DecimalType) else _HALVES[:1]
    return [f"if({name} IS NULL, NULL, xxhash64('{half}', {name}))" for half in halves]


def _encode_as_halves(df: DataFrame) -> DataFrame:
    """Encode each column as two flat columns: ``low_*`` (null for null input) and ``high_*`` (0 if unused)."""
    encoding_exprs = {
        f"{half}_{field.name}": expr
        for field in df.schema
        for half, expr in zip_longest(
            _HALVES, _build_encoding_exprs(field), fillvalue="0L"
        )
    }
    return df.select(*alias_columns(**encoding_exprs))


def _count_pairs(encoded_df: DataFrame, pairs: _Pairs) -> DataFrame:
    """Count the value combinations of the given pairs, producing one output of ``_compute_joint_counts``."""
    cell_exprs = [
        f"struct({pair_id} AS pair, low_{a} AS a_low, high_{a} AS a_high, low_{b} AS b_low, high_{b} AS b_high)"
        for pair_id, (a, b) in pairs.items()
    ]
    return _count_cells(encoded_df, cell_exprs)


def _count_pairs_with_shared_column(
    encoded_df: DataFrame, pairs: _Pairs, shared_col: str
) -> DataFrame:
    """Like ``_count_pairs``, for pairs containing ``shared_col``. Input already partitioned by it needs no shuffle."""
    other_cols = {
        pair_id: b if a == shared_col else a for pair_id, (a, b) in pairs.items()
    }
    cell_exprs = [
        f"struct({pair_id} AS pair, low_{name} AS low, high_{name} AS high)"
        for pair_id, name in other_cols.items()
    ]
    counts_df = _count_cells(
        encoded_df, cell_exprs, f"low_{shared_col}", f"high_{shared_col}"
    )
    shared_is_first = col("pair").isin(
        [pair_id for pair_id, (a, _) in pairs.items() if a == shared_col]
    )
    side_exprs = {}
    for half in _HALVES:
        shared_value = col(f"{half}_{shared_col}")
        other_value = col(half)
        side_exprs[f"a_{half}"] = when(shared_is_first, shared_value).otherwise(
            other_value
        )
        side_exprs[f"b_{half}"] = when(shared_is_first, other_value).otherwise(
            shared_value
        )
    return counts_df.select("pair", *alias_columns(**side_exprs), "copies")


def _count_cells(
    encoded_df: DataFrame, cell_exprs: Sequence[str], *shared_cols: str
) -> DataFrame:
    exploded_df = encoded_df.selectExpr(
        *shared_cols, f"inline(array({', '.join(cell_exprs)}))"
    ).dropna()
    return exploded_df.groupBy(*exploded_df.columns).agg(
        *alias_columns(copies="count(*)")
    )


def _summarize_distributions(joint_counts_df: DataFrame) -> DataFrame:
    """Compute ``size``, ``entropy`` and ``kept`` for each pair's joint and marginal distributions.

    ``kept`` is the number of rows left if each value retains only its most frequent value in the other column.
    Combinations are already counted, so they just pass through the per-value aggregation, grouped by their count.
    """
    explode_expr = """inline(array(
        struct('both' AS side, copies AS low, 0L AS high),
        struct('first' AS side, a_low AS low, a_high AS high),
        struct('second' AS side, b_low AS low, b_high AS high)
    ))"""
    value_counts_df = (
        joint_counts_df.selectExpr("pair", "copies", explode_expr)
        .groupBy("pair", "side", "low", "high")
        .agg(*alias_columns(size="sum(copies)", most="max(copies)"))
        .withColumn("each", F.expr("if(side = 'both', most, size)"))
    )
    entropy_expr = (
        "if(max(each) = sum(size), 0, ln(sum(size)) - sum(size * ln(each)) / sum(size))"
    )
    return value_counts_df.groupBy("pair", "side").agg(
        *alias_columns(entropy=entropy_expr, kept="sum(most)", size="sum(size)")
    )
