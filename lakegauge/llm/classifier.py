"""A k-nearest neighbours (k-NN) document quality classifier based on latent semantic analysis (LSA).

Each text is represented as a term count vector of hashed words, character class bigrams, and the numbers of new and
repeated word trigrams. The latent space is a truncated singular value decomposition (SVD) of the labelled sample's
TF-IDF vectors. The sample's latent vectors are broadcast, and every document is compared with all of them using batched
matrix multiplication, so scoring requires no shuffle.
"""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lakegauge.functions.expressions import column
from lakegauge.llm.blocks import BLOCK_ROWS, map_blocks, encode_utf8
from lakegauge.llm.examples import LabelledDocuments

WORD_BUCKETS = 1024

# ASCII character classes. Lower-case letters and all unlisted characters share one additional default class.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "'\"`",
    "()[]{}<>",
    "#*$%&",
    "|/\\",
    "-_=+~^@",
)

_NUM_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(CHARACTER_CLASSES, start=1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_NUM_TERMS = WORD_BUCKETS + _NUM_CHARACTER_CLASSES**2 + 2

# Similarities within this tolerance are ties: rounding in a matrix product depends on a row's position in its block.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NeighbourModel:
    """The projection from term space to latent space, plus the unit vector and label of each training example."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_classifier(
    labelled_docs: LabelledDocuments, max_examples: int = 10_000, dimensions: int = 64
) -> NeighbourModel:
    """Fit the latent space on at most ``max_examples`` labelled documents, which also form the k-NN training set.

    The model stores about ``max_examples * dimensions`` values, regardless of corpus size.
    """
    examples = labelled_docs.sample(_compressed_term_vector, max_examples)

    def iter_blocks() -> Iterator[np.ndarray]:
        for start in range(0, max(len(examples), 1), BLOCK_ROWS):
            buffers = (
                zlib.decompress(row.features)
                for row in examples[start : start + BLOCK_ROWS]
            )
            yield np.frombuffer(b"".join(buffers), np.float32).reshape(-1, _NUM_TERMS)

    idf = 1 + np.log(
        (1 + len(examples))
        / (1 + sum(np.count_nonzero(tf, axis=0) for tf in iter_blocks()))
    )
    tfidf_blocks = (_normalise_rows(tf * idf) for tf in iter_blocks())
    # The eigenvectors of the small Gram matrix are the right singular vectors, in ascending order of singular value.
    _, eigenvectors = np.linalg.eigh(sum(block.T @ block for block in tfidf_blocks))
    projection = (
        idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(examples))]
    )
    vectors = np.vstack([_normalise_rows(tf @ projection) for tf in iter_blocks()])
    return NeighbourModel(
        projection, vectors, np.array([row.label for row in examples])
    )


def with_quality_score(
    docs: DataFrame,
    model: NeighbourModel,
    neighbours: int = 7,
    sharpness: int = 16,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, from 0 to 1: the mean label of the nearest examples, weighted by cosine ** ``sharpness``.

    ``neighbours`` is k; all examples tied with the k-th nearest are included. The score depends only on the full text.
    Null or blank text scores 0. Text with no similar example (e.g. when there were no labels) scores 0.5.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.projection, model.vectors, model.labels)
    )

    def score_block(texts: list[bytes]) -> np.ndarray:
        projection, vectors, labels = broadcast_model.value
        tf = np.array([_term_vector(text) for text in texts])
        similarities = _normalise_rows(tf @ projection) @ vectors.T
        return np.where(
            tf.any(axis=1),
            _weighted_knn_vote(similarities, labels, neighbours, sharpness),
            0.0,
        )

    return docs.withColumn(
        "score", map_blocks(score_block, pa.float64(), encode_utf8(column(text_column)))
    )


def _weighted_knn_vote(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int, sharpness: int
) -> np.ndarray:
    kth_similarity = (
        np.partition(similarities, -neighbours, axis=1)[:, [-neighbours]]
        if len(labels) > neighbours
        else 0
    )
    is_neighbour = similarities >= np.maximum(kth_similarity - _TOLERANCE, _TOLERANCE)
    text_indices, example_indices = np.unravel_index(
        np.flatnonzero(is_neighbour), similarities.shape
    )
    weights = similarities[text_indices, example_indices] ** sharpness
    label_sums, weight_sums = (
        np.bincount(text_indices, votes, len(similarities))
        for votes in (weights * labels[example_indices], weights)
    )
    return np.divide(
        label_sums,
        weight_sums,
        out=np.full(len(similarities), 0.5),
        where=weight_sums > 0,
    ).round(6)


def _compressed_term_vector(text: Column) -> Column:
    """Return the compressed term vector. Vectors are sparse, so the sample is decompressed only one block at a time."""
    return map_blocks(
        lambda texts: [zlib.compress(_term_vector(text), 1) for text in texts],
        pa.binary(),
        encode_utf8(text),
    )


def _term_vector(text: bytes) -> np.ndarray:
    """Return the term counts, square-root scaled so that frequent terms do not dominate."""
    word_hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.int64)
    if not len(word_hashes):
        return np.zeros(_NUM_TERMS, np.float32)
    char_classes = np.frombuffer(
        (b" " + text + b" ").translate(_BYTE_TO_CLASS), np.uint8
    )
    trigrams = np.sort(
        word_hashes[:-2] ^ (word_hashes[1:-1] << 15) ^ (word_hashes[2:] << 31)
    )
    n_repeats = np.count_nonzero(trigrams[1:] == trigrams[:-1])
    counts = [
        np.bincount(word_hashes % WORD_BUCKETS, minlength=WORD_BUCKETS),
        np.bincount(
            char_classes[:-1] * _NUM_CHARACTER_CLASSES + char_classes[1:],
            minlength=_NUM_CHARACTER_CLASSES**2,
        ),
        [len(word_hashes) - n_repeats, n_repeats],
    ]
    return np.sqrt(np.concatenate(counts), dtype=np.float32)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
