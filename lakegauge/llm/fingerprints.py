"""Document fingerprints based on polynomial prefix hashes.

A text with the code points c[0], c[1], ... has the prefix array P[i] = sum of (c[j] + 1) * base^j for j < i, modulo a
prime. The hash of any span is then (P[end] - P[start]) / base^start, so two spans can be compared in constant time, and
the longest common extension of two offsets is found by binary search. Three primes give a 96-bit hash. The bases are
fixed, so fingerprints can be stored and compared across runs; they are not designed to resist collision attacks.

All operations are row-wise and require no shuffle. Offsets are zero-based; offsets and lengths are in code points.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lakegauge.functions.expressions import column
from lakegauge.llm.blocks import decode_utf8, map_blocks, encode_utf8

# The three largest primes below 2^32, and a base for each.
PRIMES = (4_294_967_291, 4_294_967_279, 4_294_967_231)
BASES = (2_654_435_761, 2_246_822_519, 3_266_489_917)

_MODULI = np.array(PRIMES, np.uint64)[:, None]

# Number of (code point * power) products that can be summed without overflowing 64 bits.
_CHUNK_SIZE = 2048

_COMPARISON_TYPE = pa.struct(
    [
        ("left_fingerprint", pa.string()),
        ("right_fingerprint", pa.string()),
        ("common_prefix", pa.int64()),
        ("common_suffix", pa.int64()),
        ("likeness", pa.float64()),
    ]
)


def with_fingerprints(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``fingerprint``, the hash of the full text as 24 hex digits. Null and empty texts hash to all zeros."""
    return docs.withColumn(
        "fingerprint",
        map_blocks(_fingerprint_block, pa.string(), encode_utf8(column(text_column))),
    )


def compare_texts(left: Column, right: Column) -> Column:
    """Compare two texts by their common prefix and suffix.

    Returns a struct of ``left_fingerprint``, ``right_fingerprint``, ``common_prefix``, ``common_suffix`` and
    ``likeness``. The suffix never overlaps the prefix. ``likeness`` is the fraction of the longer text that they cover:
    1 for identical texts, including when both are null or empty, and 0 if the texts differ at both ends.
    """
    return map_blocks(
        _compare_block, _COMPARISON_TYPE, encode_utf8(left), encode_utf8(right)
    )


def span_fingerprints(text: Column, spans: Column) -> Column:
    """Return the fingerprint of each ``[start, length]`` span in an array. Identical substrings always hash the same.

    Spans are clamped to the text bounds. A null array is treated as empty, and a null value as 0.
    """
    return map_blocks(
        _span_fingerprints_block, pa.list_(pa.string()), encode_utf8(text), spans
    )


def longest_common_extensions(left: Column, right: Column, starts: Column) -> Column:
    """Return the length of the longest match starting at each ``[left_start, right_start]`` pair in an array.

    Offsets are clamped to the text bounds. A null array is treated as empty, and a null value as 0.
    """
    return map_blocks(
        _common_extensions_block,
        pa.list_(pa.int64()),
        encode_utf8(left),
        encode_utf8(right),
        starts,
    )


class _PowerTable:
    """Modular powers of one base per prime, using a lookup table for each of three digits of the exponent."""

    def __init__(self, bases: Sequence[int]):
        self.tables = []
        multiplier = np.array(bases, np.uint64)[:, None]
        for _ in range(3):
            table = np.ones_like(multiplier)
            while table.shape[1] < _CHUNK_SIZE:
                table = np.hstack([table, table * multiplier % _MODULI])
                multiplier = multiplier * multiplier % _MODULI
            self.tables.append(table)

    def __call__(self, exponents: np.ndarray) -> np.ndarray:
        low, middle, high = (
            table[:, exponents // _CHUNK_SIZE**digit % _CHUNK_SIZE]
            for digit, table in enumerate(self.tables)
        )
        return low * middle % _MODULI * high % _MODULI


_POWERS = _PowerTable(BASES)
_INVERSE_POWERS = _PowerTable(
    [pow(base, -1, prime) for base, prime in zip(BASES, PRIMES)]
)


class _PrefixHashes:
    """Prefix hashes for a batch of texts, concatenated so that NumPy operations are vectorised across the batch."""

    def __init__(self, texts: Sequence[bytes]):
        strings = decode_utf8(texts)
        self.lengths = np.array([len(string) for string in strings], np.int64)
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        codes = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4") + 1
        self._prefixes = np.zeros((len(PRIMES), len(codes) + 1), np.uint32)
        chunk_starts = np.arange(0, len(codes), _CHUNK_SIZE)
        for start, power in zip(
            chunk_starts.tolist(), _POWERS(chunk_starts).T[:, :, None]
        ):
            chunk = codes[start : start + _CHUNK_SIZE]
            sums = (
                np.cumsum(chunk * _POWERS.tables[0][:, : len(chunk)], axis=1) % _MODULI
            )
            previous_prefix = self._prefixes[:, start : start + 1]
            self._prefixes[:, start + 1 : start + 1 + _CHUNK_SIZE] = (
                sums * power + previous_prefix
            ) % _MODULI

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of each span as a column of three residues."""
        difference = (
            self._prefixes[:, starts + lengths] + _MODULI - self._prefixes[:, starts]
        )
        return difference % _MODULI * _INVERSE_POWERS(starts) % _MODULI

    def fingerprints(self) -> list[str]:
        return _to_hex(self.spans(self.starts, self.lengths))


def _to_hex(hashes: np.ndarray) -> list[str]:
    return [residues.tobytes().hex() for residues in hashes.T.astype(">u4")]


def _longest(
    hashes_match: Callable[[np.ndarray], np.ndarray], max_lengths: np.ndarray
) -> np.ndarray:
    """Find the longest lengths, up to ``max_lengths``, at which all residues match, using vectorised binary search."""
    lengths = np.zeros_like(max_lengths)
    for bit in reversed(range(int(max_lengths.max(initial=0)).bit_length())):
        candidates = np.minimum(lengths + 2**bit, max_lengths)
        lengths = np.where(hashes_match(candidates).all(axis=0), candidates, lengths)
    return lengths


def _common_extension_lengths(
    left: _PrefixHashes,
    left_starts: np.ndarray,
    right: _PrefixHashes,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    return _longest(
        lambda length: left.spans(left_starts, length)
        == right.spans(right_starts, length),
        max_lengths,
    )


def _fingerprint_block(texts: list[bytes]) -> list[str]:
    return _PrefixHashes(texts).fingerprints()


def _compare_block(lefts: list[bytes], rights: list[bytes]) -> list[tuple]:
    left = _PrefixHashes(lefts)
    right = _PrefixHashes(rights)
    min_lengths, max_lengths = np.sort([left.lengths, right.lengths], axis=0)
    prefix = _common_extension_lengths(
        left, left.starts, right, right.starts, min_lengths
    )
    suffix = _longest(
        lambda length: left.spans(left.ends - length, length)
        == right.spans(right.ends - length, length),
        min_lengths - prefix,
    )
    similarity = np.divide(
        prefix + suffix,
        max_lengths,
        out=np.ones(len(max_lengths)),
        where=max_lengths > 0,
    )
    return list(
        zip(
            left.fingerprints(),
            right.fingerprints(),
            prefix.tolist(),
            suffix.tolist(),
            similarity.tolist(),
        )
    )


def _span_fingerprints_block(
    texts: list[bytes], spans: list[list | None]
) -> list[list[str]]:
    hashes = _PrefixHashes(texts)
    rows, starts, lengths = _flatten_pairs(spans)
    starts = np.minimum(starts, hashes.lengths[rows])
    lengths = np.minimum(lengths, hashes.lengths[rows] - starts)
    return _regroup_by_row(
        _to_hex(hashes.spans(hashes.starts[rows] + starts, lengths)), spans
    )


def _common_extensions_block(
    lefts: list[bytes], rights: list[bytes], starts: list[list | None]
) -> list[list[int]]:
    left = _PrefixHashes(lefts)
    right = _PrefixHashes(rights)
    rows, left_starts, right_starts = _flatten_pairs(starts)
    left_remaining = np.maximum(left.lengths[rows] - left_starts, 0)
    right_remaining = np.maximum(right.lengths[rows] - right_starts, 0)
    max_lengths = np.minimum(left_remaining, right_remaining)
    lengths = _common_extension_lengths(
        left,
        left.ends[rows] - left_remaining,
        right,
        right.ends[rows] - right_remaining,
        max_lengths,
    )
    return _regroup_by_row(lengths.tolist(), starts)


def _flatten_pairs(pairs_by_row: list[list | None]) -> np.ndarray:
    """Flatten pairs into arrays of row indices, first values and second values. Null and negative values become 0."""
    flattened = [
        (row, *(max(value or 0, 0) for value in pair or (0, 0)))
        for row, pairs in enumerate(pairs_by_row)
        for pair in pairs or ()
    ]
    return np.array(flattened, np.int64).reshape(len(flattened), 3).T


def _regroup_by_row(values: list, pairs_by_row: list[list | None]) -> list[list]:
    value_iter = iter(values)
    return [[next(value_iter) for _ in pairs or ()] for pairs in pairs_by_row]
