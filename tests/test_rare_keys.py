"""Tests for joins and quarantining when matching keys are sparse but too numerous to broadcast."""

import pytest

from lakegauge.operators.joins import join_null_safe, join_sparse_matches
from lakegauge.quality.screening import quarantine_rows
from lakegauge.sources.split import SplitOutput
from lakegauge.telemetry.capture import measured
from tests.support import assert_rows, settings, compute_task_totals

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_valid_rows_are_not_shuffled_or_sorted(spark, tmp_path):
    df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id % 19900 AS key", "1 AS price", "sha2(string(id), 512) AS note"
    )
    output = SplitOutput(spark, str(tmp_path))
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as measurement:
        quarantine_rows(df, ["key"], "price", output)
    assert (
        output.accepted().count(),
        output.rejected().filter("repeated_key").count(),
    ) == (19_800, 200)
    assert (
        compute_task_totals(measurement, "sum(shuffle_bytes_written)")[0] < 20_000 * 20
    )
    assert measurement.log().filter("contains(line_text, 'Sort [table_part')").isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_prefilter_preserves_all_matches(spark, how):
    left_df = spark.range(600).selectExpr(
        "nullif(id % 150, 0) AS code",
        "double(elt(int(id % 4) + 1, 'NaN', '0.0', NULL, '-0.0')) AS amount",
        "collate(if(id < 300, 'shop', 'SHOP'), 'UTF8_LCASE') AS shop",
        "id",
    )
    keys = ["code", "amount", "shop"]
    right_df = left_df.filter("id < 20").withColumnRenamed("id", "partner")
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows(
            join_sparse_matches(left_df, right_df, keys, how),
            join_null_safe(left_df, right_df, keys, how).collect(),
        )
