"""Tests for the defining properties of the Hilbert curve and for Hilbert-based sharding."""

import zlib
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, lit, shiftright

from lakegauge.llm.queries import document_shards
from lakegauge.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from lakegauge.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from tests.support import assert_rows


def assert_balanced_contiguous_shards(rows: list, n_shards: int) -> None:
    sizes = Counter(row.shard for row in rows)
    assert {sizes[shard] for shard in range(n_shards)} <= {
        len(rows) // n_shards,
        len(rows) // n_shards + 1,
    }
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.slot for row in sorted_rows] == [
        slot for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert all(
        prev.curve_index <= curr.curve_index for prev, curr in pairwise(sorted_rows)
    )


@pytest.mark.parametrize(
    ("width", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 3), (5, 2)]
)
def test_hilbert_index_is_bijective_with_unit_steps_and_contiguous_subcubes(
    spark, width, bits
):
    coords = [shiftright("id", axis * bits) % 2**bits for axis in range(width)]
    curve = sorted(
        spark.range(2 ** (width * bits))
        .select(hilbert_index(coords, bits), array(*coords))
        .collect()
    )
    assert [index for index, _ in curve] == list(range(2 ** (width * bits)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev, curr)) == 1
        for (_, prev), (_, curr) in pairwise(curve)
    )
    for level in range(bits):
        subcubes = {
            (index >> level * width, *(coord >> level for coord in point))
            for index, point in curve
        }
        assert len(subcubes) == len(curve) >> level * width


def test_shards_of_skewed_data_support_pruning_on_either_dimension(spark, tmp_path):
    df = spark.range(4096).selectExpr(
        "pow(2, id % 64) AS amount", "date_from_unix_date(int(id div 64)) AS day"
    )
    sharded = assign_shards(df, ["amount", "day"], 16)
    bounds = shard_bounds(sharded, ["amount", "day"])
    assert_rows(bounds.select("n_rows").distinct(), [(256,)])
    assert bounds.filter("1024 BETWEEN min_amount AND max_amount").count() == 4
    assert bounds.filter("DATE '1970-02-01' BETWEEN min_day AND max_day").count() == 4

    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=5").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(256))


@pytest.mark.usefixtures("at_scale")
def test_shards_stay_balanced_with_duplicates_nulls_and_nan(spark):
    df = spark.range(1003).selectExpr(
        "if(id % 2 = 0, 'hot', nullif(string(id % 5), '1')) AS `the.source`",
        "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 3 = 0 THEN double('NaN') WHEN id % 7 > 0 THEN id END AS amount",
        "'old' AS Shard",
    )
    sharded = assign_shards(with_clashing_columns(df), ["the.source", "amount"], 7)
    assert_balanced_contiguous_shards(sharded.collect(), 7)
    assert sharded.count() == 1003
    assert_clashing_columns_preserved(sharded)


def test_document_shards_handles_edge_cases_with_fewer_rows_than_shards(
    spark, tmp_path
):
    docs = make_documents(spark, EDGE_CASE_ROWS).withColumns(
        {"lang": lit(None).cast("string"), "source": lit("a")}
    )
    with_clashing_columns(docs).write.parquet(table_path(str(tmp_path), "documents"))
    result = document_shards(spark, str(tmp_path))
    assert_balanced_contiguous_shards(result.collect(), 16)
    contents = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    ]
    assert_rows(
        result.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )


def test_shards_are_independent_of_input_partitioning(spark, medium_dir, tmp_path):
    docs = spark.read.parquet(table_path(medium_dir, "documents"))
    docs.repartition(5).write.parquet(table_path(str(tmp_path), "documents"))
    rows = document_shards(spark, medium_dir).collect()
    assert_balanced_contiguous_shards(rows, 16)
    assert_rows(document_shards(spark, str(tmp_path)), rows)


def test_rejects_index_that_overflows_int64(spark):
    with pytest.raises(ValueError, match="62"):
        assign_shards(spark.range(1), ["id"] * 4, 2, bits=16)
