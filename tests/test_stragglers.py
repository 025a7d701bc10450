"""Tests for straggler detection and the per-group medians of high-cardinality values it relies on."""

from statistics import median_low

import pytest

from lakegauge.operators.quantiles import exact_quantiles, median
from lakegauge.telemetry.capture import measured
from lakegauge.telemetry.skew import find_stragglers
from tests.support import assert_rows, compute_task_totals


def test_find_stragglers_computes_both_medians_in_one_shuffle(spark):
    tasks_df = spark.range(4000).selectExpr(
        "string(id div 100) AS execution_id",
        "id div 10 % 10 AS stage_id",
        "id % 10 AS task_index",
        "string(NULL) AS host",
        "true AS successful",
        "if(id % 10 = 9, 500, 100 + id % 10) AS duration",
        "id AS bytes_read",
        "0L AS shuffle_total_bytes_read",
    )
    with measured(spark) as measurement:
        stragglers = find_stragglers(tasks_df).collect()
    assert [(row.duration, row.median_duration) for row in stragglers] == [
        (500, 104)
    ] * 400
    assert (
        compute_task_totals(measurement, "sum(shuffle_records_written)")[0] < 1.5 * 4000
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(("count", "hot_key"), [(0, None), (900, None), (900, 7)])
def test_high_cardinality_medians_handle_nulls_duplicates_and_hot_key(
    spark, count, hot_key
):
    rows = [
        (
            hot_key if i % 3 == 0 else i % 50 or None,
            i * 37 % 101 - 20,
            i % 4 if i % 5 else None,
        )
        for i in range(count)
    ] * 2
    expected = []
    for key in {row[0] for row in rows}:
        a_values, b_values = (
            [row[i] for row in rows if row[0] == key and row[i] is not None]
            for i in (1, 2)
        )
        expected.append(
            (
                key,
                len(a_values),
                median_low(a_values),
                median_low(b_values) if b_values else None,
            )
        )
    df = spark.createDataFrame(rows, "key int, a bigint, b bigint")
    assert_rows(
        exact_quantiles(
            df, ["key"], mostly_distinct=True, of_a=median("a"), of_b=median("b")
        ),
        expected,
    )


@pytest.mark.usefixtures("at_scale")
def test_hot_key_with_distinct_values_is_distributed_across_tasks(spark):
    df = spark.range(6000).selectExpr("1 AS key", "id")
    medians_df = exact_quantiles(df, ["key"], mostly_distinct=True, middle=median("id"))
    with measured(spark) as measurement:
        assert_rows(medians_df, [(1, 6000, 2999)])
    assert compute_task_totals(measurement, "max(shuffle_records_read)")[0] < 6000 / 3
