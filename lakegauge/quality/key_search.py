"""Approximate key discovery: find the minimal column sets that meet a uniqueness threshold.

Adding a column never lowers uniqueness, so every superset of a qualifying set qualifies and every subset of a failing
set fails. Only the sets on the border between the two need to be counted. A cheap estimate per set locates that
border; where an estimate is wrong, another pass counts the remaining candidates. The result always depends on actual
counts, never on the estimates.

Wide tables have too many column sets to enumerate. The search therefore keeps a frontier of the minimal sets that have
not been pruned and expands it in bounded batches until every set in the frontier qualifies.

Sets with the same highest-cardinality column are counted with a single shuffle on that column.
"""

import math
import operator
from collections import defaultdict, deque
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct

from lakegauge.functions.expressions import quoted
from lakegauge.operators.gathering import fits_in_one_task
from lakegauge.quality.key_counts import (
    ColumnSet,
    KeyCounts,
    count_by_column,
    count_by_key,
)
from lakegauge.session import run_concurrently
from lakegauge.sources.tables import create_metadata_df

# Maximum number of candidate sets estimated and evaluated per batch.
_SETS_PER_STEP = 1500

# Approximate number of keys sampled per set to estimate its uniqueness.
_ESTIMATED_KEYS = 10_000

# Safety factor on the estimated sample size needed to reject a set, and the minimum sampling fraction.
_MARGIN = 1.3
_MIN_SHARE = 0.02

# Maximum total keys across the sets batched into one query. Above this, partial aggregates would spill.
_KEYS_PER_QUERY = 10_000_000

# A shared shuffle also counts up to this many sets above the border, in case the estimates were too optimistic.
_MAX_EXTRA_CANDIDATES = 64


def discover_keys(rows: DataFrame, min_uniqueness: float = 0.95) -> DataFrame:
    """Find the minimal column sets with uniqueness of at least ``min_uniqueness``, treating null as a regular value."""
    total = rows.count()
    unique_counts = _find_minimal_keys(rows, total, min_uniqueness) if total else {}
    records = [
        {
            "key_columns": ",".join(sorted(cols)),
            "column_count": len(cols),
            "once_rows": unique_counts[cols],
            "uniqueness": unique_counts[cols] / total,
        }
        for cols in unique_counts
    ]
    schema = "key_columns string, column_count int, once_rows bigint, uniqueness double"
    return create_metadata_df(rows.sparkSession, records, schema)


def _find_minimal_keys(
    rows: DataFrame, total: int, min_uniqueness: float
) -> dict[ColumnSet, int]:
    """Return the unique row count for each minimal qualifying column set."""
    cardinalities = rows.agg(
        *(approx_count_distinct(quoted(name)) for name in rows.columns)
    ).first()
    columns = [name for _, name in sorted(zip(cardinalities, rows.columns))]
    frontier, qualifying, expanding = {frozenset([name]) for name in columns}, {}, set()
    while pending := sorted(
        frontier - qualifying.keys(), key=lambda cols: (len(cols), sorted(cols))
    ):
        unevaluated = [
            cols for cols in pending if not any(map(cols.issubset, expanding))
        ]
        batch = set(
            islice(
                _generate_candidates(unevaluated, expanding, columns, qualifying),
                _SETS_PER_STEP,
            )
        )
        results = (
            dict(_evaluate_border_sets(rows, total, min_uniqueness, batch, columns))
            if batch
            else {}
        )
        qualifying |= {
            cols: unique_count
            for cols, unique_count in results.items()
            if unique_count is not None
        }
        failed = set(
            _get_maximal_sets(expanding | (results.keys() - qualifying.keys()))
        )
        # Defer pruning while a failed set may still expand, to avoid filling the frontier with short-lived candidates.
        for cols in sorted(failed & expanding, key=len, reverse=True):
            frontier = _advance_frontier(frontier, cols, columns)
        expanding = failed - expanding
    return {cols: qualifying[cols] for cols in frontier}


def _generate_candidates(
    frontier: Sequence[ColumnSet],
    failed: Collection[ColumnSet],
    columns: Sequence[str],
    keys: Collection[ColumnSet],
) -> Iterator[ColumnSet]:
    """Yield distinct candidate sets that contain no known key, most informative first.

    Each recently ``failed`` set is extended one column at a time, lowest cardinality first, because a large failing
    set prunes many candidates at once. The ``frontier`` sets come next, followed by the rest in breadth-first order.
    """
    keys_by_column = {name: [key for key in keys if name in key] for name in columns}

    def iter_supersets(cols: ColumnSet) -> Iterator[ColumnSet]:
        extended = ((name, cols | {name}) for name in columns if name not in cols)
        return (
            candidate
            for name, candidate in extended
            if not any(map(candidate.issuperset, keys_by_column[name]))
        )

    def iter_candidates() -> Iterator[ColumnSet]:
        for cols in failed:
            while cols := next(iter_supersets(cols), None):
                yield cols
        yield from frontier
        while queue:
            yield from iter_supersets(queue.popleft())

    seen, queue = set(), deque()
    for cols in iter_candidates():
        if cols not in seen:
            seen.add(cols)
            queue.append(cols)
            yield cols


def _advance_frontier(
    frontier: set[ColumnSet], failed: ColumnSet, columns: Sequence[str]
) -> set[ColumnSet]:
    """Return the minimal sets that remain after pruning ``failed`` and its subsets."""
    retained = {cols for cols in frontier if not cols <= failed}
    by_difference = defaultdict(list)
    for cols in retained:
        by_difference[cols - failed].append(cols)
    extended = (
        cols | {name}
        for cols in frontier - retained
        for name in columns
        if name not in failed
    )
    return retained | {
        cols
        for cols in extended
        if not any(other <= cols for other in by_difference[cols - failed])
    }


def _evaluate_border_sets(
    rows: DataFrame,
    total: int,
    min_uniqueness: float,
    pending: set[ColumnSet],
    columns: Sequence[str],
) -> Iterator[tuple[ColumnSet, int | None]]:
    """Resolve all pending sets, yielding each border set with its unique row count, or None if it does not qualify."""
    upper_bounds = _uniqueness_at_best(rows, total, pending)
    likely_keys = {cols for cols in pending if upper_bounds[cols] >= min_uniqueness}
    # Duplicates in a sample of the keys are also duplicates in the full table, so a sample can reject a set.
    fractions = {
        cols: _MARGIN * (1 - min_uniqueness) / (1 - upper_bounds[cols])
        for cols in pending - likely_keys
    }

    while pending:
        border = [
            *_get_maximal_sets(pending - likely_keys),
            *_get_minimal_sets(pending & likely_keys),
        ]
        shares = {
            cols: min(max(fractions.pop(cols, 1), _MIN_SHARE), 1) for cols in border
        }
        groups = (
            {}
            if fits_in_one_task(total)
            else _group_by_shared_column(shares, pending & likely_keys, columns)
        )
        shares |= {cols: 1 for sets in groups.values() for cols in sets}
        for cols, counts in _count_with_shared_shuffle(
            rows, total, shares, groups
        ).items():
            if (total - counts.repeated) / total < min_uniqueness:
                yield cols, None
                pending = {other for other in pending if not other <= cols}
            elif shares[cols] == 1:
                yield cols, counts.once
                pending = {other for other in pending if not other >= cols}


def _uniqueness_at_best(
    rows: DataFrame, total: int, sets: Collection[ColumnSet]
) -> dict[ColumnSet, float]:
    """Return an upper confidence bound on each set's uniqueness: the estimate plus three standard errors."""
    fraction = min(1, _ESTIMATED_KEYS / total)
    counts = _count_keys(rows, total, dict.fromkeys(sets, fraction))
    return {
        cols: (n + 3 * math.sqrt(n * (1 - fraction))) / (fraction * total)
        for cols, (n, _) in counts.items()
    }


def _group_by_shared_column(
    shares: Mapping[ColumnSet, float],
    likely_keys: set[ColumnSet],
    columns: Sequence[str],
) -> dict[str, list[ColumnSet]]:
    """Group sets by their last column in ``columns``, keeping groups that would shuffle at least one key per row."""
    groups = {}
    extras = sorted(
        likely_keys - shares.keys(), key=lambda cols: (len(cols), sorted(cols))
    )
    shuffle_column = {cols: max(cols, key=columns.index) for cols in [*shares, *extras]}
    for name in columns:
        required = [cols for cols in shares if shuffle_column[cols] == name]
        if sum(map(shares.get, required)) >= 1:
            groups[name] = (
                required
                + [cols for cols in extras if shuffle_column[cols] == name][
                    :_MAX_EXTRA_CANDIDATES
                ]
            )
    return groups


def _count_with_shared_shuffle(
    rows: DataFrame,
    total: int,
    shares: Mapping[ColumnSet, float],
    groups: Mapping[str, Sequence[ColumnSet]],
) -> dict[ColumnSet, KeyCounts]:
    """Count keys like ``_count_keys``, but share one shuffle across the sets in each of the ``groups``."""
    jobs = [
        partial(count_by_column, rows, total, sets, name)
        for name, sets in groups.items()
    ]
    if ungrouped := set(shares).difference(*groups.values()):
        jobs.append(
            partial(
                _count_keys, rows, total, {cols: shares[cols] for cols in ungrouped}
            )
        )
    results = run_concurrently(rows.sparkSession, operator.call, jobs)
    return {cols: counts for result in results for cols, counts in result.items()}


def _count_keys(
    rows: DataFrame, total: int, shares: Mapping[ColumnSet, float]
) -> dict[ColumnSet, KeyCounts]:
    """For each set, sample keys by hash at its fraction in ``shares`` and count all rows of the sampled keys."""
    batch_size = max(1, int(_KEYS_PER_QUERY / (total * max(shares.values()))))
    items = list(shares.items())
    batches = [
        dict(items[start : start + batch_size])
        for start in range(0, len(items), batch_size)
    ]
    results = run_concurrently(
        rows.sparkSession, lambda batch: count_by_key(rows, batch), batches
    )
    return {cols: counts for result in results for cols, counts in result.items()}


def _get_minimal_sets(sets: Collection[ColumnSet]) -> list[ColumnSet]:
    return [cols for cols in sets if not any(other < cols for other in sets)]


def _get_maximal_sets(sets: Collection[ColumnSet]) -> list[ColumnSet]:
    return [cols for cols in sets if not any(other > cols for other in sets)]
