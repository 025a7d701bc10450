"""Models trained on the task history. Each is a Spark ML pipeline that accepts task facts without preprocessing."""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.expressions import clamped_log1p, alias_columns
from lakegauge.sources.scratch import materialize
from lakegauge.telemetry.columns import INPUT_BYTES

# Fixed task overhead keeps run time nearly flat below 1 MB. Taking log1p of the size in MB captures that shape.
_SIZE_FEATURES = {
    "log_input": clamped_log1p(INPUT_BYTES),
    "log_input_mb": clamped_log1p(f"({INPUT_BYTES}) / 1048576"),
    "log_output_mb": clamped_log1p("(bytes_written + shuffle_bytes_written) / 1048576"),
    "log_spill_mb": clamped_log1p("disk_bytes_spilled / 1048576"),
}
_HOST_FEATURE = "nvl('host ' || host, 'unknown')"

# Feature hashing keeps the model size fixed and handles unseen hosts without a special case.
_NUM_RUNTIME_FEATURES = 2**10
_NUM_FAILURE_FEATURES = 2**15

_MAX_LOG_RUNTIME_MS = 40
_MIN_FAILURE_RISK = 1e-4


def train_runtime_model(tasks: DataFrame, path: str) -> PipelineModel | None:
    """Fit a ridge regression of log run time on data sizes and host for successful tasks, solved in one pass.

    The model is saved to ``path``, which must not already exist. Returns None if there is no training data.
    """
    training_data = tasks.filter("successful").withColumn(
        "log_run_time", F.expr(clamped_log1p("executor_run_time"))
    )
    if training_data.isEmpty():
        return None
    feature_exprs = {**_SIZE_FEATURES, "host_feature": _HOST_FEATURE}
    estimator = LinearRegression(
        labelCol="log_run_time", solver="normal", regParam=0.01
    )
    return _fit_and_save_pipeline(
        training_data, feature_exprs, _NUM_RUNTIME_FEATURES, estimator, path
    )


def predict_runtime(model: PipelineModel | None, tasks: DataFrame) -> DataFrame:
    """Add ``predicted_ms``, each task's predicted run time given its data sizes and host."""
    if model is None:
        return tasks.withColumn("predicted_ms", F.expr("double(NULL)"))
    runtime_expr = f"expm1(least(greatest(prediction, 0), {_MAX_LOG_RUNTIME_MS}))"
    return model.transform(tasks).selectExpr(
        *tasks.columns, f"{runtime_expr} AS predicted_ms"
    )


def train_failure_model(tasks: DataFrame, path: str) -> PipelineModel | None:
    """Fit a logistic regression that predicts task attempt failure from the host and speculative flag.

    Training uses pre-aggregated counts per host and outcome, so the history is scanned once regardless of the number
    of iterations. Regularization shrinks hosts with few tasks toward the average.

    The model is saved to ``path``, which must not already exist. Returns None if there is no training data.
    """
    outcome_counts = materialize(
        tasks.groupBy(
            "host", "speculative", *alias_columns(failed="double(NOT successful)")
        ).count()
    )
    (num_attempts,) = outcome_counts.agg(F.sum("count")).first()
    if not num_attempts:
        return None
    feature_exprs = {
        "host_feature": _HOST_FEATURE,
        "speculative_feature": "speculative",
    }
    estimator = LogisticRegression(
        labelCol="failed",
        weightCol="count",
        regParam=1 / num_attempts,
        standardization=False,
        tol=1e-5,
    )
    return _fit_and_save_pipeline(
        outcome_counts, feature_exprs, _NUM_FAILURE_FEATURES, estimator, path
    )


def predict_failure(model: PipelineModel | None, tasks: DataFrame) -> DataFrame:
    """Add ``failure_risk``, a probability clipped away from 0 and 1 even if the training data had only one class."""
    if model is None:
        return tasks.withColumn("failure_risk", F.expr("double(NULL)"))
    predictions = model.transform(tasks).withColumn(
        "risk", vector_to_array("probability")[1]
    )
    clipped_risk_expr = (
        f"least(greatest(risk, {_MIN_FAILURE_RISK}D), {1 - _MIN_FAILURE_RISK}D)"
    )
    return predictions.selectExpr(
        *tasks.columns, f"{clipped_risk_expr} AS failure_risk"
    )


def _fit_and_save_pipeline(
    training_data: DataFrame,
    feature_exprs: dict[str, str],
    num_features: int,
    estimator: Estimator,
    path: str,
) -> PipelineModel:
    """Fit and save the pipeline, then return the model reloaded from ``path``.

    The freshly fitted model references the Spark session in its training summary, so it cannot always be serialized
    for tasks.
    """
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        FeatureHasher(
            inputCols=list(feature_exprs),
            outputCol="features",
            numFeatures=num_features,
        ),
        estimator,
    ]
    Pipeline(stages=stages).fit(training_data).save(path)
    return PipelineModel.load(path)
