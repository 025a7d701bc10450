"""Tests for sequence packing: bucket limits against brute-force search, and batch assignment."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakegauge.llm.columns import split_words
from lakegauge.llm.packing import optimal_bucket_limits, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows


def count_padded_tokens(histogram: dict[int, int], limits) -> int:
    return sum(
        count * min(limit for limit in limits if limit >= length)
        for length, count in histogram.items()
    )


def pack_token_counts(spark, counts: list[tuple], **options):
    return pack_documents(
        spark.createDataFrame(counts, "doc_id bigint, n int"), col("n"), **options
    )


@pytest.mark.parametrize("seed", range(30))
def test_bucket_limits_minimize_padding(seed):
    rng = random.Random(seed)
    histogram = {
        length: rng.choice([1, 3, 50, 10**10])
        for length in rng.sample(range(60), rng.randint(1, 10))
    }
    *shorter_lengths, max_length = sorted(histogram)
    n_buckets = rng.randint(1, 5)
    candidates = (
        [*subset, max_length]
        for size in range(n_buckets)
        for subset in combinations(shorter_lengths, size)
    )
    limits = optimal_bucket_limits(histogram, n_buckets)
    assert len(limits) <= n_buckets and limits == sorted(set(limits))
    assert count_padded_tokens(histogram, limits) == min(
        count_padded_tokens(histogram, candidate) for candidate in candidates
    )


def test_splits_long_documents_and_keeps_empty_documents(spark):
    packed_df = pack_token_counts(
        spark,
        [(1, 17), (2, 8), (3, 0), (4, None), (5, -2)],
        max_length=8,
        n_buckets=2,
        token_budget=16,
    )
    assert_rows(
        packed_df.drop("batch_id", "slot"),
        [
            (1, 0, 0, 8, 1, 8),
            (1, 1, 8, 8, 1, 8),
            (1, 2, 16, 1, 0, 1),
            (2, 0, 0, 8, 1, 8),
            *((doc_id, 0, 0, 0, 0, 1) for doc_id in (3, 4, 5)),
        ],
    )
    assert_rows(
        packed_df.groupBy("batch_id", "bucket").count(),
        [(0, 0, 4), (1, 1, 2), (2, 1, 1)],
    )


@pytest.mark.usefixtures("at_scale")
def test_batches_are_full_contiguous_and_within_budget_with_skewed_lengths(spark):
    rng = random.Random(1)
    counts = [
        *((doc_id, int(rng.expovariate(0.02))) for doc_id in range(2000)),
        *[(None, 7)] * 1000,
    ]
    options = {"max_length": 128, "n_buckets": 5, "token_budget": 1000}
    rows = pack_token_counts(spark, counts, **options).collect()
    assert sum(row.n_tokens for row in rows) == sum(count for _, count in counts)
    limits = optimal_bucket_limits(Counter(row.n_tokens for row in rows), 5)
    assert all(
        row.padded_length == min(limit for limit in limits if limit >= row.n_tokens)
        for row in rows
    )

    slots_by_batch = defaultdict(list)
    for row in rows:
        slots_by_batch[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    for (batch_id, length), slots in slots_by_batch.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 1000
        assert (
            len(slots) == 1000 // length or (batch_id + 1, length) not in slots_by_batch
        )
    assert_rows(pack_token_counts(spark, counts[::-1], **options), rows)


def test_handles_edge_case_rows_and_empty_input(spark):
    word_count = F.size(split_words(col("text")))
    rows = pack_documents(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)), word_count
    ).collect()
    assert Counter(row.doc_id for row in rows if row.segment == 0) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert sum(row.n_tokens for row in rows) == sum(
        len(words_of(text)) for _, text in EDGE_CASE_ROWS
    )
    assert pack_documents(make_documents(spark, []), word_count).collect() == []


def test_rejects_max_length_above_token_budget(spark):
    with pytest.raises(ValueError, match="token budget"):
        pack_token_counts(spark, [], max_length=9, token_budget=8)
