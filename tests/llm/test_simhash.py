"""Tests for SimHash grouping against a brute-force pairwise reference implementation."""

import random
import string

import pytest
import xxhash

from lakegauge.llm.components import find_component_roots
from lakegauge.llm.queries import simhash_groups
from lakegauge.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from lakegauge.sources.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    prose,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows, get_executed_plan

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = words_of((text or "").translate(LOWER_CASE))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_roots(fingerprints, radius: int = 3) -> dict[int, int]:
    roots, unvisited = {}, set(fingerprints)
    for root in sorted(unvisited):
        frontier = {root} & unvisited
        while frontier:
            unvisited -= frontier
            roots |= dict.fromkeys(frontier, root)
            frontier = {
                other
                for other in unvisited
                for node in frontier
                if ((other ^ node) % 2**64).bit_count() <= radius
            }
    return roots


def reference_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    roots = reference_roots(fingerprint for _, fingerprint in doc_fingerprints)
    rows_with_ids = sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_root = {
        roots[fingerprint]: doc_id for doc_id, fingerprint in rows_with_ids
    }
    return [
        (doc_id, fingerprint, min_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.usefixtures("at_scale")
def test_groups_match_reference_for_edge_cases_and_near_duplicates(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, f"{prose(doc_id % 2, 400)} {prose(doc_id, 3)}")
            for doc_id in range(100, 140)
        ),
    ]
    expected = reference_groups(rows)
    assert (
        len({row[2] for row in expected[-40:]})
        < len({row[1] for row in expected[-40:]}) / 2
    )
    assert_rows(
        find_near_duplicate_groups(with_clashing_columns(make_documents(spark, rows))),
        expected,
    )


@pytest.mark.parametrize(("radius", "cell_size"), [(3, 16), (1, 4096), (5, 100)])
def test_tiling_preserves_connected_components_for_any_cell_size(
    spark, radius, cell_size
):
    rng = random.Random(radius)
    fingerprints = [0, -1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), radius + rng.randrange(2)))
        )
    dense_cluster = [fingerprints[2] ^ rng.getrandbits(12) for _ in range(300)]
    fingerprints = [to_signed_int64(value) for value in fingerprints + dense_cluster]
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    expected = [
        (node, root)
        for node, root in reference_roots(fingerprints, radius).items()
        if node != root
    ]
    assert_rows(
        find_component_roots(build_fingerprint_edges(df, radius, cell_size)), expected
    )


def test_dense_group_yields_far_fewer_edges_than_pairs(spark):
    pairs_within_radius = 1024 * (10 + 45 + 120) // 2
    assert (
        build_fingerprint_edges(spark.range(1024).toDF("fingerprint")).count()
        < pairs_within_radius / 10
    )


def test_long_shuffled_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "node long, other long",
    )
    assert_rows(find_component_roots(edges), [(node, 0) for node in range(1, 200)])


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (50, prose(8, 40).upper()),
        (None, prose(1, 30)),
        (None, prose(1, 30)),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert (
        get_executed_plan(deduplicated).count("Exchange hashpartitioning(_identity")
        == 2
    )
    assert_clashing_columns_preserved(deduplicated)
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [rows[index] for index in (0, 3, 4, 5, 7, 10, 11, 12, 13)],
    )


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_simhash_groups_returns_unsigned_hex_fingerprints(spark, small_dir):
    expected = reference_groups(
        load_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert_rows(
        simhash_groups(spark, small_dir),
        [(row[0], f"{row[1] % 2**64:016x}", row[2]) for row in expected],
    )
