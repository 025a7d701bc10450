"""Incrementally update the metrics of a growing table from persisted state, without rescanning earlier rows."""

import operator
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, struct, xxhash64

from lakegauge.functions.expressions import (
    column,
    alias_columns,
    quoted,
    sum_aggregates,
)
from lakegauge.operators.combine import merge_summaries, union_by_name
from lakegauge.operators.grouping import aggregate_per_key
from lakegauge.operators.increments import row_fingerprint, find_new_rows
from lakegauge.operators.joins import StoredPartners, join_per_key
from lakegauge.quality.analysis import (
    OCCURRENCES,
    ROW_COUNT,
    compute_key_frequencies,
    compute_key_metrics,
    group_metrics_by_key,
    compute_scan_aggregates,
    compute_scan_metrics,
    drop_null_keys,
)
from lakegauge.quality.metrics import Metric, ScanMetric
from lakegauge.session import run_concurrently
from lakegauge.sources.scratch import materialize, scratch_scope
from lakegauge.sources.versioned import Batch, VersionedTable

KEY_TOTALS = ("keyed_rows", "distinct_keys", "once_keys")

# A key state store compacts a partition once its folder count exceeds this limit.
MAX_PARTITION_FOLDERS = 16

_ADDITIONS = "additions"
_FINGERPRINT = "row_fingerprint"
# Identifies a period part: the rows of one period that arrived in the same batch.
_PART = "period_part"


class KeyStateStore:
    """Tracks the periods of each key's first two occurrences, and the per-period deltas of the key totals.

    Later occurrences affect neither the distinct key count nor the count of keys seen once, so at most two per key are
    read back. Periods, such as days or micro-batches, may be added in any order; already recorded periods are ignored.
    ``partition_by`` is a SQL expression over the key, such as its date. When it is set, each batch reads only the
    partitions that contain its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        period: str,
        by: Sequence[str] = (),
        partition_by: str | None = None,
    ):
        self._sightings = VersionedTable(spark, f"{root}/sightings", partition_by)
        self._changes = VersionedTable(spark, f"{root}/changes")
        self._key = list(key)
        self._period = period
        self._by = list(by)
        self._identity = list(dict.fromkeys([*key, *by]))

    def add(self, df: DataFrame) -> None:
        """Record one or more periods. ``df`` must contain all rows of those periods."""
        self._total_last_sightings()
        occurrences_df = compute_key_frequencies(
            df, self._key, [*self._by, self._period]
        ).withColumn("is_new", lit(True))
        if self._sightings.exists():
            history_df = self._earlier_sightings(df).withColumn("is_new", lit(False))
            occurrences_df = _exclude_recorded_periods(
                occurrences_df, self._changes.read(), self._period
            ).unionByName(history_df)

        # Putting a hash first lets the window sort resolve nearly every comparison from the 8-byte sort prefix.
        key_window = Window.partitionBy("key_hash", *self._identity)
        preceding_window = key_window.orderBy(self._period).rowsBetween(
            Window.unboundedPreceding, -1
        )
        counts_df = occurrences_df.withColumn(
            "key_hash", xxhash64(*self._identity)
        ).withColumns(
            {
                "seen": coalesce(F.sum(OCCURRENCES).over(preceding_window), lit(0)),
                "seen_on_record": coalesce(
                    expr(f"sum(if(is_new, 0, {OCCURRENCES}))").over(preceding_window),
                    lit(0),
                ),
            }
        )
        self._record(counts_df)

    def add_next(self, df: DataFrame, period: int) -> None:
        """Like ``add``, for one period later than all recorded ones. Needs no ordering, so one aggregation suffices."""
        self._total_last_sightings()
        occurrences_df = drop_null_keys(df, self._key).select(
            *self._identity, *alias_columns(**{OCCURRENCES: "1L"}, seen="0L")
        )
        if self._sightings.exists():
            if not self._changes.read().filter(col(self._period) >= period).isEmpty():
                return
            history_df = (
                self._earlier_sightings(df)
                .withColumnRenamed(OCCURRENCES, "seen")
                .drop(self._period)
            )
            occurrences_df = union_by_name([occurrences_df, history_df])
        counts_df = aggregate_per_key(
            occurrences_df,
            self._identity,
            *alias_columns(**sum_aggregates(OCCURRENCES, "seen")),
        )
        extra_cols = {
            self._period: lit(period).cast("bigint"),
            "is_new": lit(True),
            "seen_on_record": col("seen"),
        }
        self._record(counts_df.filter(f"{OCCURRENCES} > 0").withColumns(extra_cols))

    def changes(self) -> DataFrame:
        """Return the per-period deltas of ``KEY_TOTALS``. Their cumulative sum gives the totals as of each period."""
        return self._per_period(self._changes.read())

    def _record(self, occurrences_df: DataFrame) -> None:
        """Persist the occurrences that change a total, given each key's count in preceding periods (``seen``)."""
        deltas_df = occurrences_df.select(
            *self._identity,
            self._period,
            *alias_columns(
                is_needed="is_new AND seen < 2",
                keyed_rows=f"if(is_new, {OCCURRENCES}, 0)",
                distinct_keys=_net_delta_expr("int({seen} = 0)"),
                once_keys=_net_delta_expr(
                    f"int({{seen}} = 0 AND {OCCURRENCES} = 1) - int({{seen}} = 1)"
                ),
            ),
        )
        has_delta = " OR ".join(f"{name} != 0" for name in KEY_TOTALS)
        self._sightings.append(
            deltas_df.filter(has_delta), Batch(_ADDITIONS, self._additions() + 1)
        )
        self._total_last_sightings()
        folder_counts = Counter(self._sightings.current.folders.values())
        if partitions_to_compact := {
            name
            for name, count in folder_counts.items()
            if name and count > MAX_PARTITION_FOLDERS
        }:
            self._sightings.replace(
                self._sightings.read(partitions_to_compact).filter("is_needed"),
                partitions_to_compact,
            )

    def _total_last_sightings(self) -> None:
        """Roll up the latest batch's deltas into the changes table. Idempotent; also recovers an interrupted run."""
        batch = Batch(_ADDITIONS, self._additions())
        if batch.number and not self._changes.has_batch(batch):
            version = self._sightings.current
            latest_df = self._sightings.read(
                version=version.added_after(version.number - 1)
            )
            self._changes.append(self._per_period(latest_df), batch)

    def _additions(self) -> int:
        return self._sightings.current.last_batches.get(_ADDITIONS, 0)

    def _per_period(self, deltas_df: DataFrame) -> DataFrame:
        return deltas_df.groupBy(*self._by, self._period).agg(
            *alias_columns(**sum_aggregates(*KEY_TOTALS))
        )

    def _earlier_sightings(self, df: DataFrame) -> DataFrame:
        """Return the recorded occurrences of the keys in ``df``.

        If the state is unpartitioned, a range filter on the first key column enables file skipping.
        """
        counts_df = aggregate_per_key(df, self._key, F.count("*").alias(OCCURRENCES))
        keys = StoredPartners.of(counts_df.drop(OCCURRENCES), self._key)
        if self._sightings.current.partition_by:
            candidates_df = self._sightings.read(
                self._sightings.partitions_of(keys.rows)
            )
        else:
            leading_col = column(self._key[0])
            min_key, max_key = (
                keys.rows.agg(agg_func(leading_col)).scalar()
                for agg_func in (F.min, F.max)
            )
            candidates_df = self._sightings.read().filter(
                leading_col.isNull() | leading_col.between(min_key, max_key)
            )
        matched_df = keys.join(candidates_df.filter("is_needed"), "left_semi")
        return matched_df.select(
            *self._identity, self._period, col("keyed_rows").alias(OCCURRENCES)
        )


class IncrementalProfile:
    """Cumulative metrics as of each period, computed from state persisted under ``root``.

    The state includes a fingerprint of every row, so a period can be added in several batches and replayed in full.
    """

    def __init__(
        self, spark: SparkSession, root: str, metrics: Mapping[str, Metric], period: str
    ):
        self._spark = spark
        self._metrics = metrics
        self._period = period
        self._latest = VersionedTable(spark, f"{root}/latest_addition")
        self._seen = VersionedTable(spark, f"{root}/fingerprints")
        self._tallies = VersionedTable(spark, f"{root}/tallies")
        self._ledgers = [
            (
                KeyStateStore(spark, f"{root}/keys-{'-'.join(key)}", key, _PART),
                key_metrics,
            )
            for key, key_metrics in group_metrics_by_key(metrics).items()
        ]

    def add(self, df: DataFrame) -> None:
        """Add the rows not yet in the profile, preserving duplicate counts. The same row is never added twice.

        New rows are staged first, so the next call can finish an interrupted batch.
        """
        with scratch_scope(self._spark):
            self._apply_latest()
            self._latest.replace(self._unseen(df))
            self._apply_latest()

    def read(self) -> DataFrame:
        """Return one row per period, equivalent to a full recompute over all rows up to and including that period."""
        by = [self._period]
        aggregates_df = self._tallies.read()
        merge_funcs = {
            name: metric.merge
            for name, metric in self._metrics.items()
            if isinstance(metric, ScanMetric)
        }
        summaries = [
            compute_scan_metrics(
                self._so_far(aggregates_df, {ROW_COUNT: "sum", **merge_funcs}),
                self._metrics,
                by,
            )
        ]
        for store, key_metrics in self._ledgers:
            # Left join so that every aggregated period part gets a row, even if all of its keys were null.
            deltas_df = aggregates_df.select(_PART).join(store.changes(), _PART, "left")
            summaries.append(
                compute_key_metrics(
                    self._so_far(deltas_df, dict.fromkeys(KEY_TOTALS, "sum")),
                    key_metrics,
                    by,
                )
            )
        return merge_summaries(summaries, by).select(*by, *map(quoted, self._metrics))

    def _unseen(self, df: DataFrame) -> DataFrame:
        fingerprinted_df = df.withColumn(_FINGERPRINT, row_fingerprint(df))
        if not self._seen.exists():
            return fingerprinted_df
        by = [self._period]
        unseen_df = materialize(
            find_new_rows(
                fingerprinted_df.select(*by, _FINGERPRINT), self._seen.read(), by
            )
        )
        candidates_df = join_per_key(
            fingerprinted_df, unseen_df.select(*by).distinct(), by, "left_semi"
        )
        return join_per_key(
            unseen_df.drop(*by),
            candidates_df.dropDuplicates([_FINGERPRINT]),
            [_FINGERPRINT],
        )

    def _apply_latest(self) -> None:
        batch = Batch(_ADDITIONS, self._latest.current.number)
        if not batch.number or self._tallies.has_batch(batch):
            return
        batch_df = self._latest.read().withColumn(
            _PART, struct(self._period, lit(batch.number).alias("addition"))
        )
        writes = [partial(store.add, batch_df) for store, _ in self._ledgers]
        writes.append(
            partial(
                self._seen.append, batch_df.select(self._period, _FINGERPRINT), batch
            )
        )
        run_concurrently(self._spark, operator.call, writes)
        # Commit the aggregates last, because they make a period part visible to readers.
        self._tallies.append(
            compute_scan_aggregates(batch_df, self._metrics, [_PART]), batch
        )

    def _so_far(
        self, per_part_df: DataFrame, merge_funcs: Mapping[str, str]
    ) -> DataFrame:
        """Compute running totals by period. The unpartitioned window stays small, as it has only one row per period."""
        agg_exprs = {
            name: f"{merge_func}({quoted(name)})"
            for name, merge_func in merge_funcs.items()
        }
        per_period_df = per_part_df.groupBy(
            col(_PART)[self._period].alias(self._period)
        ).agg(*alias_columns(**agg_exprs))
        running_totals = {
            name: f"{agg_expr} OVER (ORDER BY {self._period})"
            for name, agg_expr in agg_exprs.items()
        }
        return per_period_df.select(self._period, *alias_columns(**running_totals))


def _net_delta_expr(delta_template: str) -> str:
    """Build SQL for an occurrence's current delta minus the delta recorded before an earlier period was backfilled."""
    return f"{delta_template.format(seen='seen')} - if(is_new, 0, {delta_template.format(seen='seen_on_record')})"


def _exclude_recorded_periods(
    df: DataFrame, recorded_df: DataFrame, period: str
) -> DataFrame:
    # Safe to broadcast: there is one period per day or micro-batch, regardless of table size.
    return df.join(
        broadcast(recorded_df.select(period).distinct()), period, "left_anti"
    )
