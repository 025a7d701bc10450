"""Tests for the shared helpers: block batching, word splitting, ranking and prefix sums."""

from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, repeat

from lakegauge.llm.blocks import BLOCK_BYTES, BLOCK_ROWS, map_blocks, encode_utf8
from lakegauge.llm.columns import bucket_index, split_words
from lakegauge.llm.ordering import (
    materialize_with_row_ids,
    with_rank,
    with_exclusive_prefix_sum,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, words_of
from tests.support import assert_rows


def test_splits_words_on_ascii_whitespace_only(spark):
    rows = (
        make_documents(spark, EDGE_CASE_ROWS).select(split_words(col("text"))).collect()
    )
    assert [words for (words,) in rows] == [
        words_of(text) for _, text in EDGE_CASE_ROWS
    ]


@pytest.mark.parametrize(
    ("text_bytes", "n_rows", "largest"),
    [(1, 600, BLOCK_ROWS), (BLOCK_BYTES // 3 + 1, 7, 3)],
)
def test_blocks_respect_row_and_byte_limits(spark, text_bytes, n_rows, largest):
    text = encode_utf8(repeat((col("id") % 10).cast("string"), text_bytes))
    block_size = map_blocks(lambda block: [len(block)] * len(block), pa.int64(), text)
    assert spark.range(0, n_rows, 1, 1).select(block_size.alias("size")).agg(
        F.max("size")
    ).first() == (largest,)


@pytest.mark.parametrize("cuts", [[], [3], [0, 2, 5, 6], [1, 2, 3, 4, 5, 6, 7]])
def test_bucket_index_uses_inclusive_lower_bounds(spark, cuts):
    bucketed_df = spark.range(-1, 9).select(
        "id", bucket_index(nullif("id", lit(8)), cuts, "bigint")
    )
    assert_rows(
        bucketed_df,
        [
            *(
                (value, sum(boundary <= value for boundary in cuts))
                for value in range(-1, 8)
            ),
            (8, 0),
        ],
    )


@pytest.mark.usefixtures("at_scale")
def test_duplicate_rows_get_unique_ranks_across_partitions(spark):
    df = materialize_with_row_ids(
        spark.range(4000).selectExpr("greatest(id, 3000) AS value"), "row_id"
    )
    ranked_df = with_rank(df, ["value", "row_id"], "rank")
    assert_rows(
        ranked_df.select("rank", "value"),
        [(rank, max(rank, 3000)) for rank in range(4000)],
    )
    assert (
        ranked_df.groupBy(col("_metadata.file_path"))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1000
    )


@pytest.mark.usefixtures("at_scale")
def test_prefix_sum_accumulates_across_range_partitions(spark):
    totals_df = with_exclusive_prefix_sum(
        spark.range(200), ["id"], col("id") % 7, "before"
    )
    assert_rows(
        totals_df, zip(range(200), accumulate((i % 7 for i in range(200)), initial=0))
    )
