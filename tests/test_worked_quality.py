"""Tests for check, metric, price and lake reports, using small inputs and hand-computed expected results."""

import math
from datetime import date, datetime

from lakegauge.functions.times import epoch_millis
from lakegauge.lake import queries as lake
from lakegauge.prices import queries as prices
from lakegauge.quality import queries as quality
from tests.support import assert_rows, table

NAN, MB = float("nan"), 2**20
OUTCOME_COLUMNS = "execution_id execution_ts constraint_name constraint_status"


def march_datetime(day: int) -> datetime:
    return datetime(2025, 3, day)


def make_size_metric_save(
    subject_table: str, june_day: int, value: float | None, save_id: int = 0
) -> dict:
    metric = {"metric_name": "Size", "metric_instance": "*", "metric_value": value}
    result_ms = epoch_millis(datetime(2025, 6, june_day, 23))
    return {
        "save_id": save_id,
        "subject_table": subject_table,
        "result_ms": result_ms,
        "metric_list": [metric],
    }


def test_latest_check_status_breaks_ties_by_greatest_execution_id(report):
    rows = [
        ("a", march_datetime(1), "x", "Success"),
        ("B", march_datetime(2), "x", "Success"),
        ("b", march_datetime(1), "x", "Failure"),
    ]
    rows += [
        ("b", march_datetime(2), "x", "Failure"),
        ("b", march_datetime(2), "y", "Success"),
    ]
    history = table(OUTCOME_COLUMNS, *rows) + table(
        OUTCOME_COLUMNS, ("c", march_datetime(3), "x", "Odd"), check_name="never"
    )
    assert_rows(
        report(quality.latest_check_status, check_history=history),
        [
            ("", "", 3, "b", march_datetime(2), 1, march_datetime(2)),
            ("", "never", 1, "c", march_datetime(3), 1, None),
        ],
    )


def test_pass_rates_are_compared_only_between_consecutive_weeks(report):
    rows = [
        ("a", march_datetime(3), "x", "Success"),
        ("b", march_datetime(9), "x", "Success"),
        ("b", march_datetime(9), "x", "Failure"),
    ]
    history = table(
        OUTCOME_COLUMNS,
        *rows,
        ("c", march_datetime(10), "x", "Success"),
        ("d", march_datetime(24), "x", "Failure"),
    )
    assert_rows(
        report(quality.constraint_pass_rates, check_history=history).drop(
            "subject_table", "check_name"
        ),
        [
            ("x", date(2025, 3, 3), 2, 1, 0.5, None),
            ("x", date(2025, 3, 10), 1, 0, 1.0, 0.5),
            ("x", date(2025, 3, 24), 1, 1, 0.0, None),
        ],
    )


def test_incident_stays_open_across_date_gaps_until_a_run_passes(report):
    rows = [
        ("a", march_datetime(1), "x", "Failure"),
        ("b", march_datetime(9), "x", "Failure"),
        ("b", march_datetime(9), "x", "Success"),
    ]
    history = table(
        OUTCOME_COLUMNS,
        *rows,
        ("c", march_datetime(9), "x", "Success"),
        ("d", march_datetime(9), "x", "Failure"),
    )
    assert_rows(
        report(quality.constraint_incidents, check_history=history).drop(
            "subject_table", "check_name"
        ),
        [
            ("x", "a", march_datetime(1), march_datetime(9), 2, march_datetime(9)),
            ("x", "d", march_datetime(9), march_datetime(9), 1, None),
        ],
    )


def test_coverage_counts_skipped_days_and_staleness(report):
    history = table(
        "subject_table execution_ts",
        *(("t", march_datetime(day)) for day in (1, 1, 3, 7)),
        ("u", march_datetime(9)),
    )
    assert_rows(
        report(quality.check_coverage, check_history=history),
        [
            ("t", date(2025, 3, 1), date(2025, 3, 7), 2, 4, 3, 3),
            ("u", date(2025, 3, 9), date(2025, 3, 9), 0, 0, 0, 1),
        ],
    )


def test_purged_run_is_restored_once_preserving_legitimate_duplicates(report):
    columns = "execution_id constraint_name"
    purged_rows = [("purged", "x"), ("purged", "y"), ("purged", "y")]
    warehouse_rows = [
        *purged_rows * 3,
        ("kept", "x"),
        ("kept", "z"),
        ("once", "x"),
        *[("cut", "x"), ("cut", "y")] * 2,
        ("cut", "x"),
    ]
    tables = {
        "check_history": table(columns, ("kept", "x")),
        "warehouse_checks": table(columns, *warehouse_rows),
    }
    restored_df = report(quality.restored_check_history, **tables).select(
        *columns.split()
    )
    assert_rows(
        restored_df,
        [*purged_rows, ("kept", "x"), ("once", "x"), ("cut", "x"), ("cut", "y")],
    )


def test_anomaly_requires_over_three_stddevs_and_at_least_five_baseline_points(report):
    # The baseline has a mean of 10 and a sample standard deviation of 1.
    baseline = [9, 11, 9, 11, 10]
    series = {
        "at": [*baseline, 13],
        "beyond": [*baseline, NAN, None, 13.1],
        "short": [*baseline[:4], 99],
    }
    saves = [
        make_size_metric_save(name, *point, save_id=2)
        for name, values in series.items()
        for point in enumerate(values, 1)
    ]
    assert_rows(
        report(
            quality.metric_anomalies,
            metric_saves=[*saves, make_size_metric_save("at", 6, 500, save_id=1)],
        ),
        [("beyond", "Size", "*", date(2025, 6, 8), 13.1, 5, 10.0)],
    )


def test_size_forecast_extrapolates_trend_and_weekend_effect(report):
    # Linear trend of 100 + 2 * day, minus 30 on Saturday the 7th and Sunday the 8th.
    saves = [
        make_size_metric_save("t", day, size)
        for day, size in [(5, 110), (6, 112), (7, 84), (8, 86), (9, 118)]
    ]
    saves += [make_size_metric_save("one weekend day", day, 1) for day in (5, 6, 7, 9)]
    daily_forecasts = enumerate(
        [162.0, 164.0, 166.0, 168.0, 140.0, 142.0, 174.0], start=1
    )
    expected = [("t", date(2025, 7, day), 5, size) for day, size in daily_forecasts]
    assert_rows(report(quality.size_forecast, metric_saves=saves), expected)

    volume_check_df = report(
        quality.volume_check,
        metric_saves=[
            *saves,
            make_size_metric_save("t", 25, 179),
            make_size_metric_save("t", 28, 156),
        ],
    )
    assert_rows(
        volume_check_df,
        [
            ("t", date(2025, 6, 25), 5, 150.0, 179.0, False),
            ("t", date(2025, 6, 28), 5, 126.0, 156.0, True),
        ],
    )


def test_suggested_constraints_are_learned_before_june_and_validated_on_later_data(
    report,
):
    columns = "product_id store price"
    split_ts = datetime(2025, 6, 1)
    training_rows = table(
        columns,
        *[(1, "a", 2.0)] * 4,
        (1, None, 3.0),
        (2, None, NAN),
        received_at=datetime(2025, 5, 31),
    )
    holdout_rows = table(columns, (1, "a", 3.0), (None, "a", 3.5), received_at=split_ts)
    assert_rows(
        report(prices.suggest_constraints, prices=training_rows + holdout_rows),
        [
            ("not_null", "collected_on", None, 100, 1.0, True),
            ("not_null", "product_id", None, 100, 0.5, False),
            ("not_null", "store", None, 66, 1.0, True),
            ("not_null", "price", None, 100, 1.0, True),
            ("known_value", "product_id", None, 83, 1.0, True),
            ("known_value", "store", None, 33, 0.0, False),
            ("at_most", "price", 3.0, 83, 0.5, False),
        ],
    )


def test_store_name_variants_map_to_most_frequent_spelling_with_lexicographic_tiebreak(
    report,
):
    names = ["Café", "Café", "café ", "Cafe", "b", "B", None]
    result = report(prices.store_name_variants, prices=table("store", *zip(names)))
    assert_rows(result, [("café ", 1, "Café", 2), ("b", 1, "B", 1)])


def test_misread_ids_are_distinguished_from_placeholders_and_shared_product_names(
    report,
):
    rows = [
        *[(1, "a")] * 9,
        (2, "a"),
        (2, "b"),
        (2, "c"),
        (7, "a"),
        (7, "a"),
        (7, "b"),
        (8, None),
        (0, "a"),
    ]
    tied_rows = table("product_id", (6,), (5,), (None,), product_name="rice")
    assert_rows(
        report(
            prices.misread_product_ids,
            prices=table("product_id store", *rows, product_name="tea") + tied_rows,
        ),
        [
            ("tea", 2, 3, 3, 1, 9, "shared_name"),
            ("tea", 7, 3, 2, 1, 9, "misread"),
            ("tea", 8, 1, 0, 1, 9, "misread"),
            ("tea", 0, 1, 1, 1, 9, "placeholder"),
            ("rice", 6, 1, 1, 5, 1, "misread"),
        ],
    )


def test_column_dependence_uses_rows_where_both_columns_are_non_null(report):
    rows = [
        (1, "tea", "a"),
        (2, "tea", "b"),
        (3, "rice", "a"),
        (4, "rice", "b"),
        (None, None, "a"),
    ]
    result = report(
        prices.column_dependence,
        prices=table("product_id product_name store", *rows, collected_on=None),
    )
    one_bit = math.log(2)
    store_entropy = -0.6 * math.log(0.6) - 0.4 * math.log(0.4)
    null_date_rows = [
        ("collected_on", name, 0, *[None] * 5)
        for name in "delivery_id product_id product_name store".split()
    ]
    assert_rows(
        result,
        [
            *null_date_rows,
            ("delivery_id", "product_id", 4, 0.0, 2 * one_bit, 0.0, 0.25, 1.0),
            ("delivery_id", "product_name", 4, 0.0, one_bit, 0.0, 0.5, 1.0),
            ("delivery_id", "store", 5, 0.0, store_entropy, 0.0, 0.6, 1.0),
            ("product_id", "product_name", 4, 2 * one_bit, one_bit, one_bit, 1.0, 0.5),
            ("product_id", "store", 4, 2 * one_bit, one_bit, one_bit, 1.0, 0.5),
            ("product_name", "store", 4, one_bit, one_bit, 0.0, 0.5, 0.5),
        ],
    )


def test_freshness_with_gaps_and_negative_delays(report):
    rows = [
        ("a", date(2025, 3, 1), march_datetime(4)),
        ("a", date(2025, 3, 5), march_datetime(5)),
        ("b", date(2025, 3, 8), march_datetime(7)),
    ]
    rows += [
        (None, date(2025, 4, 1), march_datetime(1)),
        ("c", None, march_datetime(1)),
    ]
    assert_rows(
        report(
            prices.store_freshness,
            prices=table("store collected_on received_at", *rows),
        ),
        [
            ("a", date(2025, 3, 1), date(2025, 3, 5), 3, 3, 3, 1, 3),
            ("b", date(2025, 3, 8), date(2025, 3, 8), 0, 0, 0, 0, -1),
        ],
    )


def test_price_drift_is_ks_statistic_between_consecutive_months(report):
    prices_by_month = {1: [1, 2], 2: [1, 2, 2, 1, NAN, None], 3: [-1, 5, 5, 5], 5: [9]}
    rows = [
        (date(2025, month, 28), price)
        for month, price_values in prices_by_month.items()
        for price in price_values
    ]
    assert_rows(
        report(prices.price_drift, prices=table("collected_on price", *rows)),
        [("", date(2025, 2, 1), 4, 2, 0.0), ("", date(2025, 3, 1), 4, 4, 0.75)],
    )


def test_price_outliers_differ_from_median_by_more_than_factor_of_eight(report):
    price_values = [0.5, 1, 8, 8, 9, 64, 65, 65, 0, -1, NAN, float("inf"), None]
    result = report(
        prices.price_outliers,
        prices=table("price", *zip(price_values), collected_on=None, store=None),
    )
    assert_rows(
        result,
        [
            (None, 0, None, 0.5, 0, 8.0, "low"),
            *[(None, 0, None, 65.0, 0, 8.0, "high")] * 2,
        ],
    )


def test_lake_usage_rolls_up_to_all_ancestor_folders(report):
    cutoff = datetime(2025, 6, 24)
    before_cutoff = datetime(2025, 6, 23, 23, 59, 59, 999_999)
    objects = [
        ("a/b/x", 5, before_cutoff),
        ("a/b/", 0, before_cutoff),
        ("a/y", 7, cutoff),
        ("A/y", 1, cutoff),
        ("loose", 9, cutoff),
    ]
    assert_rows(
        report(
            lake.lake_usage_by_folder,
            lake_objects=table("object_path size_bytes modified_at", *objects),
        ),
        [
            ("a/", 1, 3, 12, 5, cutoff),
            ("a/b/", 2, 2, 5, 5, before_cutoff),
            ("A/", 1, 1, 1, 0, cutoff),
        ],
    )


def test_small_files_are_reported_when_compaction_would_reduce_file_count(report):
    objects = [
        ("a/1", 100 * MB),
        ("a/2", 100 * MB),
        ("a/3", 128 * MB),
        ("a/_SUCCESS", 0),
        ("a/.crc", 0),
        ("a/", 0),
    ]
    objects += [("b/1", 100 * MB), ("b/2", 100 * MB + 1), ("x", 0), ("y", 0)]
    result = report(
        lake.small_file_folders, lake_objects=table("object_path size_bytes", *objects)
    )
    assert_rows(result, [("a/", 3, 2, 200 * MB, 1), ("", 2, 2, 0, 1)])


def test_output_is_unfinished_without_top_level_success_marker_or_with_temporary_files(
    report,
):
    relative_paths = [
        "done/_SUCCESS",
        "done/_temporary",
        "deep/x/_SUCCESS",
        "left/_SUCCESS",
        "left/x/_temporary/0",
        "file",
    ]
    paths = [f"lake/output/job/{path}" for path in relative_paths] + [
        "lake/output_old/job/run/part"
    ]
    objects = table(
        "object_path", *zip(paths), size_bytes=2, modified_at=march_datetime(1)
    )
    assert_rows(
        report(lake.unfinished_outputs, lake_objects=objects),
        [
            ("lake/output/job/deep/", False, 1, 2, 0, 0, march_datetime(1)),
            ("lake/output/job/left/", True, 2, 4, 1, 2, march_datetime(1)),
        ],
    )
