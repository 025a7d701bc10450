"""Tests for column dependence on high-cardinality pairs, with about as many distinct combinations as rows."""

import math
from collections import Counter
from itertools import combinations

import pytest

from lakegauge.quality.dependence import compute_pairwise_dependence
from lakegauge.telemetry.capture import measured
from tests.support import assert_rows, compute_task_totals


def test_pairs_with_common_high_cardinality_column_share_one_shuffle(
    spark, many_groups
):
    df = spark.range(4000).selectExpr(
        "id div 20 AS item",
        *(f"(id + {offset}) % 20 AS c{offset}" for offset in range(4)),
    )
    dependence = compute_pairwise_dependence(df, df.columns)
    with measured(spark) as measurement:
        actual = dependence.collect()
    assert sorted(row.first_determines for row in actual) == [0.05] * 4 + [1.0] * 6
    assert (
        compute_task_totals(measurement, "sum(shuffle_records_written)")[0] < 2 * 4000
    )


def test_large_and_small_table_paths_agree_on_skewed_values_and_nulls(spark, request):
    df = spark.range(3000).selectExpr(
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(id div 3) END AS `a.name`",
        "if(id % 3 = 0, 0, nullif(id % 700, 4)) AS code",
        "double(elt(int(id % 4) + 1, 'NaN', '0.0', '-0.0', NULL)) AS amount",
    )
    expected = compute_pairwise_dependence(df, df.columns).collect()
    request.getfixturevalue("many_groups")
    assert_rows(compute_pairwise_dependence(df, df.columns), expected)


def test_shuffles_only_one_fingerprint_per_row(spark, many_groups, monkeypatch):
    monkeypatch.setattr("lakegauge.operators.gathering.GROUPS_PER_TASK", 50_000)
    df = spark.range(0, 600_000, 1, 1).selectExpr(
        "id div 30000 AS day",
        "id % 30000 AS item",
        "concat('name ', id % 30000 % 24000) AS name",
    )
    dependence = compute_pairwise_dependence(df, df.columns)
    with measured(spark) as measurement:
        actual = dependence.collect()
    assert sorted(row.second_determines for row in actual) == [0.05, 0.05, 0.8]
    assert (
        compute_task_totals(measurement, "sum(shuffle_bytes_written)")[0] < 40 * 600_000
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_matches_reference_for_mixed_types_with_nulls_and_duplicates(
    spark, request, is_large
):
    base_df = spark.range(600).selectExpr(
        "date_from_unix_date(int(nullif(id % 9, 8) - 4)) AS day",
        "shiftleft(nullif(id % 250, 7) - 100, 32) AS code",
        "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(id % 300) END AS name",
        "timestamp_micros(nullif(id % 400, 1)) AS moment",
        "CAST(id % 3 AS decimal(10, 0)) * 18446744073709551616BD AS amount",
        "double(elt(int(id % 5) + 1, 'NaN', '0.0', '-0.0', '0.5', NULL)) AS share",
        "nullif(id % 4, 3) > 0 AS flag",
    )
    df = base_df.union(base_df)
    rows = [
        ["NaN" if value != value else value for value in row] for row in df.collect()
    ]
    expected = [
        (
            first,
            second,
            *reference_dependence_measures(
                [(row[i], row[j]) for row in rows if None not in (row[i], row[j])]
            ),
        )
        for (i, first), (j, second) in combinations(enumerate(df.columns), 2)
    ]
    if is_large:
        request.getfixturevalue("many_groups")
    assert_rows(compute_pairwise_dependence(df, df.columns), expected)


def reference_dependence_measures(pairs: list[tuple]) -> tuple:
    n_rows = len(pairs)
    first_entropy, second_entropy, joint_entropy = (
        sum(
            count / n_rows * math.log(n_rows / count)
            for count in Counter(values).values()
        )
        for values in (*zip(*pairs), pairs)
    )
    ascending_counts = Counter(pairs).most_common()[::-1]
    dependency_ratios = [
        sum({pair[side]: count for pair, count in ascending_counts}.values()) / n_rows
        for side in (0, 1)
    ]
    return (
        n_rows,
        first_entropy,
        second_entropy,
        max(first_entropy + second_entropy - joint_entropy, 0.0),
        *dependency_ratios,
    )
