"""Pack documents into token-budget batches, using length buckets that minimise padding."""

from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    get,
    greatest,
    lit,
    posexplode_outer,
    xxhash64,
)

from lakegauge.functions.expressions import column, alias_columns
from lakegauge.llm.columns import array_literal, bucket_index
from lakegauge.llm.ordering import materialize_with_row_ids, with_rank


def pack_documents(
    docs: DataFrame,
    token_count: Column,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    id_column: str = "doc_id",
) -> DataFrame:
    """Split documents into sequences and assign each sequence to a batch.

    Sequences have at most ``max_length`` tokens; long documents are split rather than truncated. The result has one row
    per sequence: the id, ``segment``, ``token_start`` and ``n_tokens``; its ``bucket`` and that bucket's
    ``padded_length``; and ``batch_id`` and ``slot``, both consecutive and zero-based. Each batch holds as many padded
    sequences from one bucket as fit in ``token_budget``; only a bucket's last batch can be partial. Within a bucket,
    sequences are shuffled deterministically by id, independent of the input partitioning.

    A null, negative or zero token count produces one empty sequence. Null and duplicate ids get no special handling.
    Only ids and counts are shuffled, and the length histogram has at most ``max_length + 1`` rows.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "packing needs at least one bucket, and a max_length from 1 to the token budget"
        )
    sequences_df = materialize_with_row_ids(
        _split_into_sequences(docs, token_count, max_length, id_column), "row_id"
    )
    histogram = dict(sequences_df.groupBy("n_tokens").count().collect())
    limits = optimal_bucket_limits(histogram, n_buckets)

    end_ranks = [
        sum(count for length, count in histogram.items() if length <= limit)
        for limit in limits
    ]
    start_ranks = [0, *end_ranks]
    batch_sizes = [token_budget // max(limit, 1) for limit in limits]
    n_batches = [
        -((start - end) // size)
        for start, end, size in zip(start_ranks, end_ranks, batch_sizes)
    ]

    def get_by_bucket(values: list[int]) -> Column:
        return get(array_literal(values, "bigint"), "bucket")

    bucketed_df = sequences_df.withColumn(
        "bucket", bucket_index(col("n_tokens") - 1, limits, "bigint")
    )
    sort_keys = [
        "bucket",
        xxhash64("id", "segment"),
        "id",
        "segment",
        "n_tokens",
        "row_id",
    ]
    offset = col("rank") - get_by_bucket(start_ranks)
    return with_rank(bucketed_df, sort_keys, "rank").select(
        col("id").alias(id_column),
        "segment",
        "token_start",
        "n_tokens",
        "bucket",
        *alias_columns(
            padded_length=get_by_bucket(limits),
            batch_id=get_by_bucket([0, *accumulate(n_batches)])
            + call_function("div", offset, get_by_bucket(batch_sizes)),
            slot=(offset % get_by_bucket(batch_sizes)).cast("int"),
        ),
    )


def optimal_bucket_limits(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return ascending upper limits for at most ``n_buckets`` buckets that minimise padding; ties favour lower limits.

    ``cost[k, j]`` is the minimum padded token count for the ``j`` shortest lengths in ``k`` buckets.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    n_buckets = min(n_buckets, len(lengths))
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    backpointers = np.zeros_like(cost)
    for end, length in enumerate(lengths, start=1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end], backpointers[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)

    limits, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        limits.append(lengths[end - 1])
        end = backpointers[bucket, end]
    return limits[::-1]


def _split_into_sequences(
    docs: DataFrame, token_count: Column, max_length: int, id_column: str
) -> DataFrame:
    counts_df = docs.select(
        *alias_columns(
            id=column(id_column), total=greatest(token_count.cast("bigint"), lit(0))
        )
    )
    starts = expr(f"sequence(0L, greatest(total - 1, 0), {max_length:d}L)")
    segments_df = counts_df.select(
        "id", "total", posexplode_outer(starts).alias("segment", "token_start")
    )
    return segments_df.withColumn(
        "n_tokens", expr(f"least(total - token_start, {max_length:d})")
    ).drop("total")
