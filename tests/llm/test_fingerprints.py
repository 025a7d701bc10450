"""Tests for prefix hashes against a reference polynomial hash and direct string comparison."""

import os
import random

from pyspark.sql.functions import col, lit

from lakegauge.llm.fingerprints import (
    BASES,
    PRIMES,
    longest_common_extensions,
    compare_texts,
    span_fingerprints,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from tests.support import assert_rows


def polynomial(text: str | None) -> str:
    hex_digest = ""
    for base, prime in zip(BASES, PRIMES):
        hash_value = 0
        for char in reversed(text or ""):
            hash_value = (hash_value * base + ord(char) + 1) % prime
        hex_digest += f"{hash_value:08x}"
    return hex_digest


def common_prefix(left: str, right: str) -> int:
    return len(os.path.commonprefix([left, right]))


def compare_text_pairs(spark, pairs: list[tuple]) -> list:
    pairs_df = spark.createDataFrame(pairs, "left string, right string")
    return [
        result
        for (result,) in pairs_df.select(
            compare_texts(col("left"), col("right"))
        ).collect()
    ]


def test_fingerprint_matches_polynomial_hash_of_full_text(spark):
    rows = [*EDGE_CASE_ROWS, (7, "\0"), (8, "\0\0"), (9, "\U0010ffff" * 5000)]
    result_df = with_fingerprints(
        with_clashing_columns(make_documents(spark, rows)).withColumn(
            "fingerprint", lit(0)
        )
    )
    assert_rows(
        result_df.select("doc_id", "fingerprint"),
        [(doc_id, polynomial(text)) for doc_id, text in rows],
    )
    assert_clashing_columns_preserved(result_df)


def test_handles_empty_input_and_invalid_utf8(spark):
    assert with_fingerprints(make_documents(spark, [])).collect() == []
    invalid_df = spark.range(1).selectExpr("string(X'61ff') AS text")
    assert_rows(
        with_fingerprints(invalid_df).select("fingerprint"), [(polynomial("a�"),)]
    )


def test_similarity_is_common_prefix_and_suffix_ratio(spark):
    pairs = [
        (None, ""),
        ("same", "same"),
        ("abc", None),
        ("abXcd", "abYYcd"),
        ("aaa", "aaaa"),
        ("xay", "zaw"),
    ]
    expected = [
        (0, 0, 1.0),
        (4, 0, 1.0),
        (0, 0, 0.0),
        (2, 2, 4 / 6),
        (3, 0, 0.75),
        (0, 0, 0.0),
    ]
    results = compare_text_pairs(spark, pairs)
    assert [result[2:] for result in results] == expected
    assert [result[:2] for result in results] == [
        tuple(map(polynomial, pair)) for pair in pairs
    ]


def test_locates_single_character_change_in_large_text(spark):
    text = "ab😀" * 1_500_000
    (result,) = compare_text_pairs(
        spark, [(text, text[:4_300_000] + "!" + text[4_300_001:])]
    )
    assert (result.common_prefix, result.common_suffix) == (4_300_000, 199_999)


def test_thue_morse_strings_avoid_power_of_two_modulus_collision(spark):
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    (result,) = compare_text_pairs(
        spark, [(thue_morse, thue_morse.translate(str.maketrans("ab", "ba")))]
    )
    assert result.left_fingerprint != result.right_fingerprint and result.likeness == 0


def test_span_fingerprints_and_common_extensions_match_string_slicing(spark):
    rng = random.Random(0)
    rows = [
        (
            *("".join(rng.choices("aaaaaaaaé", k=rng.randrange(60))) for _ in range(2)),
            [[rng.randrange(70), rng.randrange(70)] for _ in range(rng.randrange(8))],
        )
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        rows, "left string, right string, pairs array<array<bigint>>"
    ).coalesce(1)
    result_df = df.select(
        span_fingerprints(df.left, df.pairs),
        longest_common_extensions(df.left, df.right, df.pairs),
    )
    assert result_df.collect() == [
        (
            [polynomial(left[start : start + length]) for start, length in pairs],
            [
                common_prefix(left[left_offset:], right[right_offset:])
                for left_offset, right_offset in pairs
            ],
        )
        for left, right, pairs in rows
    ]


def test_null_spans_are_empty_and_invalid_offsets_default_to_zero(spark):
    rows = [("ab", None), ("ab", [None, [None, 1], [-3, 2]])]
    df = spark.createDataFrame(rows, "text string, pairs array<array<int>>")
    actual = df.select(span_fingerprints(df.text, df.pairs)).collect()
    assert actual == [([],), ([polynomial(""), polynomial("a"), polynomial("ab")],)]
