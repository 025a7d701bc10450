"""Tests for metrics, checks, the metrics repository, incremental profiles, key discovery and quarantining."""

import random
from collections import Counter
from dataclasses import replace
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, to_date

from lakegauge.prices import queries
from lakegauge.prices.curation import CuratedPrices
from lakegauge.prices.rules import PRICE_CHECK, PRICE_KEY, PRICE_PROFILE
from lakegauge.quality import (
    ERROR,
    Check,
    Completeness,
    Compliance,
    Distinctness,
    Maximum,
    NonNegative,
    Size,
    Uniqueness,
    analyze,
    measure,
    verify,
)
from lakegauge.quality.catalog import verify_catalog
from lakegauge.quality.incremental import KeyStateStore, IncrementalProfile
from lakegauge.quality.key_search import discover_keys
from lakegauge.quality.queries import SPRING_IN_PRODUCTION, load_metrics, save_metrics
from lakegauge.quality.repository import (
    MetricsRepository,
    ResultKey,
    ResultFilter,
    build_save_record,
)
from lakegauge.quality.screening import DeliveryValidator, quarantine_rows
from lakegauge.sources.split import SplitOutput
from lakegauge.sources.tables import load_table
from lakegauge.sources.versioned import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    stop_at_commit,
)

NAN = float("nan")


def collect_constraint_statuses(df, check: Check) -> list[str]:
    return [
        row.constraint_status
        for row in verify(df, [check]).orderBy("constraint_no").collect()
    ]


@pytest.mark.parametrize(
    "rows",
    [[(1, "a"), (1, "a"), (2, "b")], [(1, None), (1, None), (2, "x"), (None, None)]],
)
def test_key_metrics_include_partially_null_keys_and_exclude_all_null_keys(spark, rows):
    metrics = {"distinct": Distinctness(["a", "b"]), "unique": Uniqueness(["b", "a"])}
    assert_rows(
        measure(spark.createDataFrame(rows, "a int, b string"), metrics),
        [(2 / 3, 1 / 3)],
    )


def test_nan_counts_as_non_null_and_null_fails_compliance(spark):
    df = spark.createDataFrame(
        [(NAN,), (None,), (-0.0,), (-1.0,)], "`unit.price` double"
    )
    metrics = [
        Completeness("unit.price"),
        NonNegative("unit.price"),
        Maximum("unit.price"),
        Compliance("low", "`unit.price` < 5"),
    ]
    expected = [
        ("Completeness", 0.75),
        ("NonNegative", 0.75),
        ("Maximum", NAN),
        ("Compliance", 0.5),
    ]
    assert_rows(analyze(df, metrics).select("metric_name", "metric_value"), expected)


def test_completeness_exactly_at_threshold_passes(spark):
    df = spark.range(20).selectExpr("nullif(id, 0) AS id")
    check = (
        Check("c").is_complete("id").has_completeness("id", lambda ratio: ratio >= 0.95)
    )
    assert collect_constraint_statuses(df, check) == ["Failure", "Success"]


def test_missing_or_wrong_type_column_fails_only_its_own_constraints(spark):
    df = spark.range(3).selectExpr("id", "'x' AS name")
    check = (
        Check("c", ERROR)
        .is_complete("id")
        .is_complete("absent")
        .is_non_negative("name")
        .is_unique(["id", "absent"])
    )
    check = check.requires(Compliance("broken", "absent > 0"), lambda ratio: ratio >= 0)
    assert collect_constraint_statuses(df, check) == ["Success", *["Failure"] * 4]
    status_df = (
        verify(df, [check, Check("fine", ERROR).is_unique("id")])
        .select("check_name", "check_status")
        .distinct()
    )
    assert_rows(status_df, [("c", "Error"), ("fine", "Success")])


def test_input_columns_do_not_collide_with_internal_column_names(spark):
    df = spark.range(4).selectExpr("id % 3 AS occurrences", "0 AS label", "1 AS place")
    assert_rows(
        analyze(df, [Uniqueness("occurrences")], by=["label", "place"]).select(
            "metric_value"
        ),
        [(0.5,)],
    )
    assert_rows(
        verify(df, [Check("c").is_unique("occurrences")], by=["label"]).select(
            "metric_value"
        ),
        [(0.5,)],
    )


def test_profile_scans_once_plus_once_per_key_and_prunes_columns(spark, small_dir):
    metrics = [*PRICE_PROFILE.values(), Distinctness(PRICE_KEY[::-1])]
    plan = get_executed_plan(analyze(load_table(spark, small_dir, "prices"), metrics))
    assert plan.count("FileScan") == 3
    assert "product_name" not in plan and "Python" not in plan


def test_repository_upserts_by_result_key(spark, tmp_path):
    repository = MetricsRepository(spark, str(tmp_path))
    may = datetime(2025, 5, 1)
    june = datetime(2025, 6, 1)
    for size, timestamp, tags in [
        (1, may, {"tag": "a", "env": "prod"}),
        (2, june, {"tag": "b"}),
        (3, may, {"env": "prod", "tag": "a"}),
    ]:
        repository.save(
            build_save_record(
                analyze(spark.range(size), [Size()]), ResultKey("t", timestamp, tags)
            )
        )
    assert_rows(
        repository.load().select("result_ts", "tag_value", "metric_value"),
        [(may, "a", 3.0), (june, "b", 2.0)],
    )
    assert_rows(
        repository.load(ResultFilter({"tag": "b"})).select("metric_value"), [(2.0,)]
    )
    assert_rows(
        repository.load(ResultFilter(start=may, end=june)).select("metric_value"),
        [(3.0,)],
    )


def test_json_repository_handles_out_of_order_replayed_and_interrupted_saves(
    spark, odd_dir, tmp_path
):
    saves_df = load_table(spark, odd_dir, "metric_saves")
    repository = MetricsRepository(spark, str(tmp_path))
    repository.save(saves_df.filter("save_id >= 0"))
    with stop_at_commit(1):
        repository.save(saves_df)
    repository.save(saves_df.filter("save_id < 100"))
    assert_matches_sql(repository.load().drop("result_ts"), save_metrics, odd_dir)
    assert_matches_sql(
        repository.load(SPRING_IN_PRODUCTION).drop("save_id", "result_ms"),
        load_metrics,
        odd_dir,
    )


def test_save_is_append_only_and_merge_lists_compacted_files_for_deletion(
    spark, tmp_path
):
    repository = MetricsRepository(spark, str(tmp_path))
    file_snapshots = []
    for size, name in enumerate("abca"):
        repository.save(
            build_save_record(
                analyze(spark.range(size), [Size()]),
                ResultKey(name, datetime(2025, 5, 1)),
            )
        )
        file_snapshots.append(set(tmp_path.rglob("*.json")))
    assert file_snapshots[0] < file_snapshots[1] < file_snapshots[2] < file_snapshots[3]
    assert all(len(file.read_text().splitlines()) == 1 for file in file_snapshots[3])
    files_to_delete = {
        tmp_path / row.object_path for row in repository.merge().collect()
    }
    assert files_to_delete == file_snapshots[3]
    for file in files_to_delete:
        file.unlink()
    assert_rows(
        repository.load().select("subject_table", "metric_value"),
        [("a", 3.0), ("b", 1.0), ("c", 2.0)],
    )
    assert len(list(tmp_path.rglob("*.json"))) == 1


def test_large_rule_catalog_aggregates_check_status_across_metric_batches(spark):
    rules_df = spark.range(12_000).selectExpr(
        "id AS rule_id",
        "if(id < 6000, 'a', 'b') AS check_name",
        "'Error' AS check_level",
        "'ContainedIn' AS metric_name",
        "array('digit') AS column_names",
        "array(string(id % 5)) AS allowed_values",
        "if(id = 11999, 0.2D, 0.1D) AS min_value",
        "double(NULL) AS max_value",
    )
    result_df = verify_catalog(
        spark.range(10).selectExpr("string(id) AS digit"), rules_df, metrics_per_query=2
    )
    assert_rows(
        result_df.groupBy("check_name", "check_status", "constraint_status").count(),
        [
            ("a", "Success", "Success", 6000),
            ("b", "Error", "Success", 5999),
            ("b", "Error", "Failure", 1),
        ],
    )


def test_incremental_profile_accepts_late_rows_without_double_counting(
    spark, odd_dir, tmp_path
):
    prices_df = load_table(spark, odd_dir, "prices").withColumn(
        "arrival_day", to_date("received_at")
    )
    profile = IncrementalProfile(spark, str(tmp_path), PRICE_PROFILE, "arrival_day")
    for df in (
        prices_df.filter("product_id < 5").distinct(),
        prices_df.filter("product_id > 8"),
        prices_df,
        prices_df,
    ):
        profile.add(df)
    assert_matches_sql(profile.read(), queries.incremental_profile, odd_dir)


def test_incremental_profile_handles_out_of_order_replayed_and_interrupted_loads(
    spark, odd_dir, tmp_path
):
    prices_df = load_table(spark, odd_dir, "prices").withColumn(
        "arrival_day", to_date("received_at")
    )

    def open_profile() -> IncrementalProfile:
        return IncrementalProfile(spark, str(tmp_path), PRICE_PROFILE, "arrival_day")

    open_profile().add(prices_df.filter("month(arrival_day) IN (4, 6)"))
    days_before = open_profile().read().count()
    with stop_at_commit(2):
        open_profile().add(prices_df.filter("month(arrival_day) = 8"))
    assert open_profile().read().count() == days_before
    open_profile().add(prices_df.filter("month(arrival_day) <= 4"))
    open_profile().add(prices_df)
    assert_matches_sql(open_profile().read(), queries.incremental_profile, odd_dir)


def test_key_state_store_does_not_double_count_when_interrupted_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lakegauge.sources.versioned.MAX_APPENDED_FOLDERS", 1)
    state_store = KeyStateStore(spark, str(tmp_path), ["id"], "day")
    daily_dfs = [
        spark.range(day, day + 3).withColumn("day", lit(day)) for day in range(3)
    ]
    state_store.add(daily_dfs[0])
    state_store.add(daily_dfs[1])
    with stop_at_commit(2):
        state_store.add(daily_dfs[2])
    state_store.add(daily_dfs[2])
    assert_rows(state_store.changes(), [(0, 3, 3, 3), (1, 3, 1, -1), (2, 3, 1, 0)])


def test_partitioned_key_state_store_limits_folders_per_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lakegauge.quality.incremental.MAX_PARTITION_FOLDERS", 1)
    state_store = KeyStateStore(
        spark, str(tmp_path), ["id"], "batch", partition_by="id % 2"
    )
    for batch_id in range(3):
        state_store.add_next(spark.range(batch_id, batch_id + 3), batch_id)
    assert_rows(state_store.changes(), [(0, 3, 3, 3), (1, 3, 1, -1), (2, 3, 1, 0)])
    assert len(VersionedTable(spark, str(tmp_path / "sightings")).current.folders) == 2


@pytest.mark.parametrize(
    ("seed", "sets_per_step"), [(0, 512), (1, 512), (2, 512), (3, 6)]
)
def test_key_discovery_matches_brute_force_search(
    spark, monkeypatch, seed, sets_per_step
):
    monkeypatch.setattr("lakegauge.quality.key_search._SETS_PER_STEP", sets_per_step)
    rng, columns = random.Random(seed), "abcde"
    cardinalities = rng.sample([2, 8, 8, 40, 40, 200], len(columns))
    rows = [
        tuple(rng.randrange(cardinality) or None for cardinality in cardinalities)
        for _ in range(200)
    ]
    unique_counts = {
        indices: list(
            Counter(tuple(row[i] for i in indices) for row in rows).values()
        ).count(1)
        for size in range(1, 6)
        for indices in combinations(range(5), size)
    }
    keys = [indices for indices, count in unique_counts.items() if count >= 190]
    expected = [
        (
            ",".join(columns[i] for i in indices),
            len(indices),
            unique_counts[indices],
            unique_counts[indices] / 200,
        )
        for indices in keys
        if not any(set(other) < set(indices) for other in keys)
    ]
    assert expected
    assert_rows(
        discover_keys(
            spark.createDataFrame(rows, ", ".join(f"{name} int" for name in columns))
        ),
        expected,
    )


@pytest.mark.parametrize("estimate", [0.0, 1.0])
def test_inaccurate_uniqueness_estimate_does_not_change_discovered_keys(
    spark, monkeypatch, estimate
):
    monkeypatch.setattr("lakegauge.quality.key_search._KEYS_PER_QUERY", 1)
    monkeypatch.setattr(
        "lakegauge.quality.key_search._uniqueness_at_best",
        lambda df, total, sets: dict.fromkeys(sets, estimate),
    )
    df = (
        spark.range(2000)
        .selectExpr("id % 40", "id div 40", "least(id, 1900)", "least(id, 1899)")
        .toDF(*"abcd")
    )
    expected = [("c", 1, 1900, 0.95), ("a,b", 2, 2000, 1.0)]
    assert_rows(discover_keys(df), expected)


def test_key_discovery_handles_table_too_wide_for_exhaustive_search(spark):
    low_cardinality_exprs = [f"id % {2 + i % 3} AS coarse_{i}" for i in range(37)]
    df = spark.range(600).selectExpr(
        "id % 60 AS a", "id div 60 AS b", "id AS c", *low_cardinality_exprs
    )
    assert_rows(discover_keys(df), [("c", 1, 600, 1.0), ("a,b", 2, 600, 1.0)])


def test_key_discovery_normalizes_nan_and_signed_zero(spark, empty_dir):
    df = spark.createDataFrame(
        [(NAN, 0.0, 1), (NAN, -0.0, 2)], "a double, b double, c int"
    )
    assert_rows(discover_keys(df), [("c", 1, 2, 1.0)])
    assert queries.discover_unique_keys(spark, empty_dir).isEmpty()


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, odd_dir, tmp_path):
    prices_df = load_table(spark, odd_dir, "prices")
    output = SplitOutput(spark, str(tmp_path))
    for _ in range(2):
        quarantine_rows(prices_df, PRICE_KEY, "price", output)
    assert_rows(
        output.accepted().unionByName(output.rejected().select(*prices_df.columns)),
        prices_df.collect(),
    )
    assert set(collect_constraint_statuses(output.accepted(), PRICE_CHECK)) == {
        "Success"
    }


def test_delivery_validator_writes_rows_exactly_once_after_committing_results(
    spark, medium_dir, tmp_path
):
    prices_df = load_table(spark, medium_dir, "prices")
    validator = DeliveryValidator(
        spark, str(tmp_path), replace(PRICE_CHECK, level=ERROR)
    )
    with stop_at_commit(2):
        validator.admit(prices_df.filter("delivery_id < 200"))
    assert validator.verdicts.exists() and not validator.output.table.exists()
    validator.admit(prices_df.filter("delivery_id < 300"))
    validator.admit(prices_df)
    report_df = validator.report().select(
        "delivery_id",
        "row_count",
        "failed_constraints",
        "check_status",
        "published_rows",
    )
    assert_matches_sql(report_df, queries.delivery_quality_gate, medium_dir)
    stored_df = validator.output.accepted().union(validator.output.rejected())
    assert (
        stored_df.exceptAll(prices_df).isEmpty()
        and prices_df.exceptAll(stored_df).isEmpty()
    )


def test_delivery_validator_quarantines_late_rows_and_revalidates_after_interruption(
    spark, tmp_path
):
    validator = DeliveryValidator(
        spark, str(tmp_path), Check("c", ERROR).is_non_negative("price")
    )

    def ingest_rows(*rows: tuple) -> None:
        validator.admit(
            spark.createDataFrame(list(rows), "delivery_id bigint, price int")
        )

    ingest_rows((1, 5))
    with stop_at_commit(2):
        ingest_rows((2, 5))
    for _ in range(2):
        ingest_rows((1, 5), (1, 5), (1, -1), (2, 5), (2, -1), (3, 5))
    ingest_rows((3, 6))
    assert_rows(validator.output.accepted(), [(1, 5), (3, 5)])
    assert_rows(validator.output.rejected(), [(1, 5), (1, -1), (2, 5), (2, -1), (3, 6)])
    report_df = validator.report().select(
        "delivery_id", "check_status", "row_count", "published_rows", "late_rows"
    )
    assert_rows(
        report_df,
        [(1, "Success", 1, 1, 2), (2, "Error", 2, 0, 0), (3, "Success", 1, 1, 1)],
    )


def test_price_upsert_handles_out_of_order_replayed_and_interrupted_loads(
    spark, odd_dir, tmp_path
):
    prices_df = load_table(spark, odd_dir, "prices")
    curated = CuratedPrices(spark, str(tmp_path))
    curated.merge(prices_df.filter(f"NOT {queries.IS_EARLIER_ROW}"))
    with stop_at_commit(1):
        curated.merge(prices_df)
    curated.merge(prices_df)
    assert_matches_sql(curated.table.read(), queries.prices_upsert, odd_dir)
    assert_rows(
        curated.quarantine.read(),
        prices_df.exceptAll(prices_df.dropna(subset=PRICE_KEY)).distinct().collect(),
    )
