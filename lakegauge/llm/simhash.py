"""Near-duplicate detection using 64-bit SimHash fingerprints and exact, tiled Hamming distance comparison.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. Distinct fingerprints are grouped into
tiles by popcount. Two tiles are compared using XOR and bit count, and only if their popcounts differ by at most the
radius, since that difference is a lower bound on the Hamming distance.

That alone would still be quadratic, so the bits are also split into ``radius + 2`` blocks. Fingerprints within the
radius match on at least two whole blocks. For each pair of blocks, fingerprints are hashed on those bits into cells of
bounded size, and tiles are only compared within a cell. No match is missed, and the work per fingerprint does not grow
with the corpus.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    expr,
    nvl,
    struct,
    to_json,
    xxhash64,
)

from lakegauge.functions.expressions import column, alias_columns, unique_column_name
from lakegauge.llm.blocks import map_blocks, encode_utf8
from lakegauge.llm.columns import array_literal
from lakegauge.llm.components import find_component_roots, reduce_to_spanning_edges
from lakegauge.operators.joins import join_per_key
from lakegauge.sources.scratch import materialize

HASH_SEED = 42
SHINGLE_WORDS = 3
RADIUS = 3
CELL_SIZE = 4096

# Number of shingles counted, or pairs compared, per NumPy call.
_COMPARISON_CHUNK_SIZE = 2**15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Text shorter than a shingle is treated as one shingle.
    Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return map_blocks(
        lambda texts: [_compute_simhash(text, shingle_words) for text in texts],
        pa.int64(),
        encode_utf8(text),
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``; null and blank texts get no special
    treatment. Duplicate rows are preserved. ``component_id`` is null only if every id in the component is null.
    """
    members_df = _assign_components(
        docs_df, column(id_column), column(text_column), shingle_words, radius
    )
    component_ids_df = members_df.groupBy("root").agg(
        *alias_columns(component_id="min(member)")
    )
    labeled_df = join_per_key(members_df, component_ids_df, ["root"])
    return labeled_df.select(
        col("member").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the one with the minimum id, nulls last.

    Ties on id are broken by a hash of the text, and any remaining ties arbitrarily.
    """
    doc_id = column(id_column)
    text = column(text_column)
    doc_key = struct(
        *alias_columns(has_no_id=doc_id.isNull(), id=doc_id, text_hash=xxhash64(text))
    )
    join_key = unique_column_name("identity", docs_df)
    groups = _assign_components(docs_df, doc_key, text, shingle_words, radius).groupBy(
        "root"
    )
    canonical_keys_df = groups.agg(to_json(F.min("member")).alias(join_key)).select(
        join_key
    )
    # Both sides have one row per key, so the join is not skewed. A string join key lets it reuse the deduplication
    # shuffle; a struct key would be cast first.
    deduplicated_df = docs_df.withColumn(join_key, to_json(doc_key)).dropDuplicates(
        [join_key]
    )
    return deduplicated_df.join(canonical_keys_df.hint("merge"), join_key).drop(
        join_key
    )


def build_fingerprint_edges(
    fingerprints_df: DataFrame, radius: int = RADIUS, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``other`` that connect all ``fingerprint`` values within the radius."""
    if not 0 <= radius <= 62:
        raise ValueError("the radius must be from 0 to 62 bits")
    tiles_df = _build_tiles(
        materialize(fingerprints_df.select("fingerprint").distinct()), radius, cell_size
    )
    probes_df = (
        tiles_df.withColumn("gap", expr(f"explode(sequence(0, {radius:d}))"))
        .withColumn("other_part", expr("explode(sequence(0, parts - 1))"))
        .filter("gap > 0 OR other_part >= part")
        .selectExpr(
            "mask",
            "cell",
            "ones + gap AS ones",
            "other_part AS part",
            "tile AS visitor",
        )
    )
    tile_pairs_df = probes_df.join(
        tiles_df.hint("merge"), ["mask", "cell", "ones", "part"]
    ).select("visitor", "tile")
    return tile_pairs_df.mapInArrow(
        partial(_find_tile_edges, radius=radius), "node bigint, other bigint"
    )


def _assign_components(
    docs_df: DataFrame, member: Column, text: Column, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``member`` value, its ``fingerprint`` and the ``root`` fingerprint of its component."""
    members_df = materialize(
        docs_df.select(
            *alias_columns(member=member, fingerprint=simhash(text, shingle_words))
        )
    )
    roots_df = find_component_roots(
        build_fingerprint_edges(members_df, radius)
    ).withColumnRenamed("node", "fingerprint")
    return join_per_key(members_df, roots_df, ["fingerprint"], "left").withColumn(
        "root", nvl("root", "fingerprint")
    )


def _build_tiles(fingerprints_df: DataFrame, radius: int, cell_size: int) -> DataFrame:
    """Build one array per cell and popcount. Skewed cells are salted into ``parts`` to spread them across tasks."""
    n_cells = max(1, math.ceil(fingerprints_df.count() / cell_size))
    masked_df = fingerprints_df.withColumn(
        "mask", explode(array_literal(_block_pair_masks(radius), "bigint"))
    )
    bucketed_df = masked_df.withColumn(
        "cell", expr(f"pmod(xxhash64(fingerprint & mask), {n_cells})")
    )
    skewed_cells_df = (
        bucketed_df.groupBy("mask", "cell")
        .agg(*alias_columns(parts=f"count(*) div {cell_size:d}"))
        .filter("parts > 1")
    )
    return (
        join_per_key(bucketed_df, skewed_cells_df, ["mask", "cell"], "left")
        .fillna({"parts": 1})
        .withColumns(
            {
                "ones": bit_count("fingerprint"),
                "part": expr("pmod(hash(fingerprint), parts)"),
            }
        )
        .groupBy("mask", "cell", "ones", "part")
        .agg(*alias_columns(parts="max(parts)", tile="collect_list(fingerprint)"))
    )


def _block_pair_masks(radius: int) -> list[int]:
    """Return a signed 64-bit mask for each pair of the ``radius + 2`` blocks."""
    bits = np.int64(1) << np.arange(64)
    block_masks = [
        np.bitwise_or.reduce(block) for block in np.array_split(bits, radius + 2)
    ]
    return [int(first | second) for first, second in combinations(block_masks, 2)]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _COMPARISON_CHUNK_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _COMPARISON_CHUNK_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edge_arrays = [
            edges
            for probe_tile, tile in zip(*batch.columns)
            for edges in _compare_tiles(
                probe_tile.values.to_numpy(), tile.values.to_numpy(), radius
            )
        ]
        if edge_arrays:
            yield pa.record_batch(
                list(reduce_to_spanning_edges(np.hstack(edge_arrays))),
                names=["node", "other"],
            )


def _compare_tiles(
    probe_tile: np.ndarray, tile: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    chunk_size = max(1, _COMPARISON_CHUNK_SIZE // len(tile))
    for start in range(0, len(probe_tile), chunk_size):
        chunk = probe_tile[start : start + chunk_size]
        distances = np.bitwise_count((chunk[:, None] ^ tile).view(np.uint64))
        row_idx, col_idx = np.divmod(
            np.flatnonzero((distances <= radius) & (distances > 0)), len(tile)
        )
        if len(row_idx):
            yield reduce_to_spanning_edges(np.array([chunk[row_idx], tile[col_idx]]))
