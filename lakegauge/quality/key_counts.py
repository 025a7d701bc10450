"""Count unique and duplicate rows for many column sets at once.

Keys are represented as 128-bit fingerprints, which stay compact regardless of value length and are wide enough to make
the collision probability negligible for any table.
"""

import math
import sys
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from lakegauge.functions.expressions import alias_columns, quoted, sum_aggregates
from lakegauge.operators.gathering import (
    repartition_and_split_hot_keys,
    hash_wide_columns,
)
from lakegauge.operators.relational import select_columns, repartition_if_small

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ColumnSet = frozenset[str]
SampleFractions = Mapping[ColumnSet, float]

# One row's hashes for this many columns use about as much memory as one aggregation group.
_COLUMNS_PER_GROUP = 8


class KeyCounts(NamedTuple):
    """The number of counted rows with a unique key (``once``) and with a duplicated key (``repeated``)."""

    once: int = 0
    repeated: int = 0


def count_by_key(
    rows: DataFrame, fractions: SampleFractions
) -> dict[ColumnSet, KeyCounts]:
    """Compute key counts per column set, sampling keys by hash at the set's fraction.

    All rows of a sampled key are counted, and every sampled key is shuffled.
    """
    return _collect_counts_per_set(
        _count_with_shuffle(
            repartition_if_small(select_columns(rows, _get_all_columns(fractions))),
            fractions,
        ),
        fractions,
    )


def count_by_column(
    rows: DataFrame, total: int, sets: Iterable[ColumnSet], shared: str
) -> dict[ColumnSet, KeyCounts]:
    """Compute key counts for column sets that all contain ``shared``, shuffling the ``total`` rows once by that column.

    This co-locates equal keys in one partition for every set. Only rows with hot values are shuffled per key.
    """
    full_fractions = dict.fromkeys(sorted(sets, key=len), 1)
    columns = _get_all_columns(full_fractions)
    num_groups = total * math.ceil(len(columns) / _COLUMNS_PER_GROUP)
    partitioned_df, hot_df = repartition_and_split_hot_keys(
        hash_wide_columns(rows, columns), [shared], total, num_groups
    )
    count_keys = partial(
        _count_partition_keys, sets=_get_column_indices(full_fractions)
    )
    counts_df = _hash_columns(partitioned_df).mapInArrow(
        count_keys, "set_no bigint, once bigint, repeated bigint"
    )
    return _collect_counts_per_set(
        (
            counts_df
            if hot_df is None
            else counts_df.unionByName(_count_with_shuffle(hot_df, full_fractions))
        ),
        full_fractions,
    )


def _count_with_shuffle(rows: DataFrame, fractions: SampleFractions) -> DataFrame:
    upper_bounds = [
        int(fraction * 2**64) - 2**63 - 1 for fraction in fractions.values()
    ]
    sample_keys = partial(
        _sample_fingerprints,
        ranges=dict(zip(_get_column_indices(fractions), upper_bounds)),
    )
    keys_df = _hash_columns(rows).mapInArrow(
        sample_keys, "set_no bigint, low bigint, high bigint"
    )
    counts_df = keys_df.groupBy(*keys_df.columns).agg(*alias_columns(copies="count(*)"))
    return counts_df.select(
        "set_no",
        *alias_columns(
            once="if(copies = 1, 1L, 0L)", repeated="if(copies > 1, copies, 0L)"
        ),
    )


def _collect_counts_per_set(
    counts_df: DataFrame, sets: Iterable[ColumnSet]
) -> dict[ColumnSet, KeyCounts]:
    totals_df = counts_df.groupBy("set_no").agg(
        *alias_columns(**sum_aggregates(*KeyCounts._fields))
    )
    counts_by_set = {
        row.set_no: KeyCounts(row.once, row.repeated) for row in totals_df.collect()
    }
    return {
        column_set: counts_by_set.get(set_id, KeyCounts())
        for set_id, column_set in enumerate(sets)
    }


def _get_all_columns(sets: Iterable[ColumnSet]) -> list[str]:
    return sorted(frozenset().union(*sets))


def _get_column_indices(sets: Collection[ColumnSet]) -> list[frozenset[int]]:
    """Convert each column set to indices into ``_get_all_columns(sets)``."""
    columns = _get_all_columns(sets)
    return [frozenset(map(columns.index, column_set)) for column_set in sets]


def _hash_columns(rows: DataFrame) -> DataFrame:
    """Hash every column, returning all low halves followed by all high halves.

    A key's fingerprint is the XOR of its columns' hashes.
    """
    columns_by_salt = {
        f"{half}_{index}": name
        for half in ("low", "high")
        for index, name in enumerate(rows.columns)
    }
    return rows.select(
        *alias_columns(
            **{
                salt: f"xxhash64('{salt}', {quoted(name)})"
                for salt, name in columns_by_salt.items()
            }
        )
    )


def _unpack_hash_halves(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of ``_hash_columns`` output to an array indexed by (half, column, row)."""
    return np.array([hashes.to_numpy() for hashes in batch.columns]).reshape(
        2, batch.num_columns // 2, batch.num_rows
    )


def _compute_half_fingerprints(
    half_hashes: np.ndarray, col_indices: Iterable[int], rows: np.ndarray | slice
) -> np.ndarray:
    """Compute one 64-bit half of a column set's fingerprints for the selected rows."""
    return reduce(np.bitwise_xor, (half_hashes[index][rows] for index in col_indices))


def _sample_fingerprints(
    batches: Iterable[pa.RecordBatch], ranges: Mapping[frozenset[int], int]
) -> Iterator[pa.RecordBatch]:
    """For each column set, yield the fingerprints whose low half does not exceed the set's upper bound."""
    for low_hashes, high_hashes in map(_unpack_hash_halves, batches):
        sampled_low, sampled_high = [], []
        for col_indices, upper_bound in ranges.items():
            low = _compute_half_fingerprints(low_hashes, col_indices, slice(None))
            sampled_rows = np.flatnonzero(low <= upper_bound)
            sampled_low.append(low[sampled_rows])
            sampled_high.append(
                _compute_half_fingerprints(high_hashes, col_indices, sampled_rows)
            )
        set_ids = np.repeat(np.arange(len(ranges)), list(map(len, sampled_low)))
        yield pa.record_batch(
            {
                "set_no": set_ids,
                "low": np.concatenate(sampled_low),
                "high": np.concatenate(sampled_high),
            }
        )


def _count_partition_keys(
    batches: Iterable[pa.RecordBatch], sets: Sequence[frozenset[int]]
) -> Iterator[pa.RecordBatch]:
    """Count the unique and duplicate rows for each column set within one partition.

    For each set, only rows that are duplicates in all of its previously processed subsets are checked.
    """
    if not (chunks := list(map(_unpack_hash_halves, batches))):
        return
    low_hashes, high_hashes = np.concatenate(chunks, axis=2)
    chunks.clear()
    num_rows = low_hashes.shape[1]
    duplicate_masks = {}
    duplicate_counts = np.zeros(len(sets), np.int64)
    all_rows_mask = np.packbits(np.ones(num_rows, bool))
    for set_id, col_indices in enumerate(sets):
        candidate_mask = reduce(
            np.bitwise_and,
            (mask for other, mask in duplicate_masks.items() if other < col_indices),
            all_rows_mask,
        )
        candidate_rows = np.flatnonzero(np.unpackbits(candidate_mask))
        # Sorting by one half is much faster than sorting by both, and narrows the candidates to possible duplicates.
        low = _compute_half_fingerprints(low_hashes, col_indices, candidate_rows)
        order = np.argsort(low)
        candidate_rows = candidate_rows[order[_equals_neighbour(low[order])]]
        low, high = (
            _compute_half_fingerprints(half_hashes, col_indices, candidate_rows)
            for half_hashes in (low_hashes, high_hashes)
        )
        order = np.lexsort((high, low))
        is_duplicate = np.zeros(num_rows, bool)
        is_duplicate[candidate_rows[order]] = _equals_neighbour(low[order], high[order])
        duplicate_masks[col_indices], duplicate_counts[set_id] = np.packbits(
            is_duplicate
        ), np.count_nonzero(is_duplicate)
    yield pa.record_batch(
        {
            "set_no": np.arange(len(sets)),
            "once": num_rows - duplicate_counts,
            "repeated": duplicate_counts,
        }
    )


def _equals_neighbour(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that equal the previous or next row in every column."""
    equals_next = reduce(
        np.logical_and, (values[1:] == values[:-1] for values in columns)
    )
    mask = np.zeros(len(columns[0]), bool)
    mask[1:] = equals_next
    mask[:-1] |= equals_next
    return mask
