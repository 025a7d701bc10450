"""Test sketch estimates against exact counts and evaluate models on held-out data."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lakegauge.prices import queries as prices
from lakegauge.quality.sketches import estimate_key_metrics, find_frequent_values
from lakegauge.sources.tables import load_table
from lakegauge.sources.versioned import VersionedTable
from lakegauge.telemetry import models
from lakegauge.telemetry import queries as telemetry
from lakegauge.telemetry.profiles import FEATURE_COLUMNS, cluster_stages
from tests.support import assert_rows, connect

TRAINING_FILTER = "execution_date < DATE '2025-06-01'"


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinctness_estimates(spark, data_dir):
    exact = connect(data_dir).sql("""
        SELECT ['store_month', 'store', '', 'all'][grouping(store, month) + 1],
               store, month, count(*), count(DISTINCT product_id)
        FROM (SELECT *, date_trunc('month', received_at)::DATE AS month FROM prices WHERE product_id IS NOT NULL)
        GROUP BY ROLLUP (store, month) HAVING count(*) > 0""")
    expected = {row[:3]: row[3:] for row in exact.fetchall()}
    actual = prices.approx_distinctness(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        value_count, distinct_count = expected[row[:3]]
        assert row.value_count == value_count
        assert abs(row.distinct_estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
        assert row.distinctness == row.distinct_estimate / value_count


def test_key_metrics_are_exact_for_small_table(spark, data_dir):
    exact = connect(data_dir).sql("""
        SELECT coalesce(sum(n), 0), count(*) FILTER (n = 1) / sum(n), count(*) / sum(n)
        FROM (SELECT count(*) AS n FROM prices WHERE coalesce(collected_on::TEXT, product_id::TEXT, store) IS NOT NULL
              GROUP BY collected_on, product_id, store)""")
    assert_rows(prices.approx_key_uniqueness(spark, data_dir), exact.fetchall())


def test_key_estimates_beyond_sketch_size_with_hot_key(spark):
    df = spark.range(3_000_000).selectExpr(
        "CASE id div 1000000 WHEN 0 THEN 0 WHEN 1 THEN id ELSE -(id div 2) END AS key"
    )
    estimate = estimate_key_metrics(df, ["key"]).first()
    assert estimate == (
        3_000_000,
        pytest.approx(1 / 3, abs=0.01),
        pytest.approx(1 / 2, abs=0.01),
    )
    assert estimate == estimate_key_metrics(df.repartition(3), ["key"]).first()


def test_frequent_values(spark, data_dir):
    exact = connect(data_dir).sql(
        """
        SELECT name, value, count(*), (SELECT count(*) FROM prices)
        FROM (SELECT collected_on::TEXT AS collected_on, product_id::TEXT AS product_id, store FROM prices)
        UNPIVOT (value FOR name IN (collected_on, product_id, store)) GROUP BY name, value"""
    )
    estimates = {
        row[:2]: row.count_estimate
        for row in prices.approx_frequent_values(spark, data_dir).collect()
    }
    for name, value, count, total in exact.fetchall():
        estimate = estimates.pop((name, value), None)
        if estimate is None:
            assert count < 0.01 * total
        else:
            assert count >= 0.008 * total and abs(estimate - count) <= 0.002 * total
    assert not estimates


def test_frequent_values_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 126 = 1 THEN -2 ELSE id END AS key"
    )
    (actual,) = find_frequent_values(df, ["key"]).collect()
    assert actual == ("key", "-1", pytest.approx(10_000, abs=1000))


def test_task_quantile_estimates(spark, data_dir):
    exact = connect(data_dir).sql(
        """
        SELECT subject_table, name, list(value ORDER BY value) FROM (FROM task_history WHERE successful)
        UNPIVOT (value FOR name IN (duration, peak_execution_memory, shuffle_total_bytes_read)) GROUP BY ALL"""
    )
    expected = {row[:2]: row[2] for row in exact.fetchall()}
    actual = telemetry.approx_task_quantiles(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        values = expected[row[:2]]
        assert (row.tasks, row.max_value) == (len(values), values[-1])
        for probability, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert estimate in values
            assert (
                bisect_right(values, estimate)
                >= (probability - 0.005) * len(values) - 1
            )
            assert (
                bisect_left(values, estimate) <= (probability + 0.005) * len(values) + 1
            )


def test_runtime_model_beats_linear_baseline_on_input_size(spark, medium_dir):
    ((baseline_rmse, holdout_count),) = connect(medium_dir).sql(f"""
        WITH points AS (
            SELECT ln(1 + executor_run_time) AS y, ln(1 + bytes_read + shuffle_total_bytes_read) AS x,
                   {TRAINING_FILTER} AS trains
            FROM task_history WHERE successful
        )
        SELECT sqrt(avg((a + b * x - y) ** 2)), count(*)
        FROM points, (SELECT regr_intercept(y, x) AS a, regr_slope(y, x) AS b FROM points WHERE trains)
        WHERE NOT trains""").fetchall()
    predictions = telemetry.task_runtime_model(spark, medium_dir).collect()
    errors = [
        math.log1p(row.predicted_ms) - math.log1p(row.executor_run_time)
        for row in predictions
    ]
    assert len(predictions) == holdout_count
    assert math.sqrt(np.mean(np.square(errors))) < 0.8 * baseline_rmse


def test_failure_model_beats_smoothed_host_rate_baseline(spark, medium_dir):
    ((baseline_log_loss, holdout_count),) = connect(medium_dir).sql(f"""
        SELECT -avg(ln(if(successful, 1 - risk, risk))), count(*) FROM (
            SELECT *, (count(*) FILTER ({TRAINING_FILTER} AND NOT successful) OVER hosts + 1)
                      / (count(*) FILTER ({TRAINING_FILTER}) OVER hosts + 20) AS risk
            FROM task_history WINDOW hosts AS (PARTITION BY host)
        ) WHERE NOT {TRAINING_FILTER}""").fetchall()
    predictions = telemetry.task_failure_model(spark, medium_dir).collect()
    assert len(predictions) == holdout_count
    losses = [
        -math.log(row.failure_risk if row.unsuccessful else 1 - row.failure_risk)
        for row in predictions
    ]
    assert np.mean(losses) < baseline_log_loss


@pytest.mark.parametrize(
    "training",
    [
        "true",
        "successful AND executor_run_time = 10",
        "successful AND host = 'a' AND bytes_read = 30",
    ],
)
def test_saved_models_predict_in_range_for_edge_cases_and_unseen_hosts(
    spark, odd_dir, tmp_path, training
):
    tasks = load_table(spark, odd_dir, "task_history")
    scoring_df = tasks.union(tasks.withColumn("host", lit("new")))
    models.train_runtime_model(tasks.filter(training), str(tmp_path / "runtime"))
    runtimes = models.predict_runtime(
        PipelineModel.load(str(tmp_path / "runtime")), scoring_df
    )
    assert all(
        0 <= runtime < math.inf
        for (runtime,) in runtimes.select("predicted_ms").collect()
    )
    models.train_failure_model(tasks.filter(training), str(tmp_path / "failure"))
    risks = models.predict_failure(
        PipelineModel.load(str(tmp_path / "failure")), scoring_df
    )
    assert all(0 < risk < 1 for (risk,) in risks.select("failure_risk").collect())


def test_new_model_scores_after_session_uses_observation(spark, odd_dir, tmp_path):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    tasks = load_table(spark, odd_dir, "task_history")
    predictions = models.predict_failure(
        models.train_failure_model(tasks, str(tmp_path / "model")), tasks
    )
    assert len(predictions.collect()) == tasks.count()


def test_predictions_are_null_without_training_data(spark, small_dir, tmp_path):
    tasks = load_table(spark, small_dir, "task_history")
    tasks.filter(f"NOT {TRAINING_FILTER}").write.parquet(
        str(tmp_path / "task_history.parquet")
    )
    assert_rows(
        telemetry.task_runtime_model(spark, str(tmp_path))
        .select("predicted_ms")
        .distinct(),
        [(None,)],
    )
    assert_rows(
        telemetry.task_failure_model(spark, str(tmp_path))
        .select("failure_risk")
        .distinct(),
        [(None,)],
    )


def best_kmeans_cost(points: np.ndarray, num_clusters: int = 5) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centroids = points[rng.choice(len(points), num_clusters, replace=False)]
        for _ in range(40):
            sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[sq_dists.argmin(axis=1) == label].mean(axis=0)
                    for label in set(sq_dists.argmin(axis=1))
                ]
            )
        costs.append(sq_dists.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_stage_clusters_converge_with_low_cost(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features_sql = ", ".join(
        f"ln(1 + greatest(sum({name}), 0))" for name in FEATURE_COLUMNS
    )
    stages = (
        connect(data_dir)
        .sql(
            f"SELECT execution_id, stage_id, {features_sql} FROM stage_history GROUP BY ALL"
        )
        .fetchall()
    )
    actual = {
        row[:2]: row for row in telemetry.stage_clusters(spark, data_dir).collect()
    }
    points = np.array([stage[2:] for stage in stages])
    labels = np.array([actual[stage[:2]].cluster_no for stage in stages])
    assert len(actual) == len(stages) and set(labels) == set(range(5))
    distances = np.linalg.norm(
        points[:, None] - [points[labels == label].mean(axis=0) for label in range(5)],
        axis=2,
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert [actual[stage[:2]].distance for stage in stages] == pytest.approx(
        assigned_distances
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    assert np.square(assigned_distances).sum() <= 1.5 * best_kmeans_cost(points)


@pytest.mark.parametrize("different", [0, 1, 3, 5, 6])
def test_few_distinct_stages_fill_as_many_clusters_as_possible(
    spark, tmp_path, different
):
    features = [
        f"if(id % {different or 1} = 5, 1000000000000, id % {different or 1}) AS {name}"
        for name in FEATURE_COLUMNS
    ]
    stages = spark.range(50 * different).selectExpr(
        "'run' AS execution_id", "id AS stage_id", *features
    )
    profiles = VersionedTable(spark, str(tmp_path))
    actual = cluster_stages(stages, profiles).collect()
    assert {row.cluster_no for row in actual} == set(range(min(different, 5)))
    assert (
        sum(row.stages for row in profiles.read().collect())
        == len(actual)
        == 50 * different
    )
