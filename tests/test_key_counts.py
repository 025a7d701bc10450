"""Test key counts for multiple column sets computed from a single shuffle."""

from collections import Counter

import pytest

from lakegauge.quality.key_counts import count_by_column, count_by_key
from lakegauge.quality.key_search import discover_keys
from lakegauge.telemetry.capture import measured
from tests.support import assert_rows, compute_task_totals

pytestmark = pytest.mark.usefixtures("many_groups")


def test_keys_with_common_column_share_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr("lakegauge.quality.key_search._ESTIMATED_KEYS", 20)
    df = spark.range(8000).selectExpr(
        "id div 4 AS item", *(f"(id + {i}) % 4 AS c{i}" for i in range(5))
    )
    with measured(spark) as measurement:
        keys_df = discover_keys(df)
    assert_rows(keys_df, [(f"c{i},item", 2, 8000, 1.0) for i in range(5)])
    assert (
        compute_task_totals(measurement, "sum(shuffle_records_written)")[0] < 2 * 8000
    )


def test_counts_are_exact_with_hot_values_nulls_nan_and_signed_zero(spark):
    df = spark.range(4000).selectExpr(
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(id div 7) END AS `a.name`",
        "nullif(id % 1300, 3) AS code",
        "double(elt(int(id % 4) + 1, 'NaN', '0.0', '-0.0', NULL)) AS amount",
    )
    rows = df.selectExpr("`a.name`", "code", "string(abs(amount)) AS amount").collect()
    key_ratios = {
        frozenset(["a.name", *extra]): 1
        for extra in ([], ["code"], ["amount"], ["code", "amount"])
    }
    frequencies = {
        key: list(Counter(tuple(row[name] for name in key) for row in rows).values())
        for key in key_ratios
    }
    expected = {
        key: (counts.count(1), 4000 - counts.count(1))
        for key, counts in frequencies.items()
    }
    assert (
        count_by_column(df, 4000, key_ratios, "a.name")
        == count_by_key(df, key_ratios)
        == expected
    )
