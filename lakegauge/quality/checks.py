"""Declarative checks: define and verify named sets of constraints on metrics."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, expr, get, posexplode, struct, when

from lakegauge.functions.expressions import struct_array_literal, alias_columns, quoted
from lakegauge.quality.analysis import Measurements
from lakegauge.quality.metrics import Completeness, Metric, NonNegative, Uniqueness

WARNING = "Warning"
ERROR = "Error"
SUCCESS = "Success"
FAILURE = "Failure"

RESULT_COLUMNS = (
    "check_name",
    "check_level",
    "check_status",
    "constraint_name",
    "constraint_status",
    "constraint_message",
)

_PASSED_EXPR = "_outcome.value IS NOT NULL AND _outcome.holds IS TRUE"
_MESSAGE_EXPR = """CASE
    WHEN _passed THEN ''
    WHEN _outcome.value IS NULL THEN 'Value null: there are no rows to measure, or the columns are missing or unfit'
    ELSE 'Value ' || string(_outcome.value) || ' does not meet the requirement' END"""

# A predicate on a metric value, evaluated inside the query, e.g. ``lambda ratio: ratio >= 0.95``.
Assertion = Callable[[Column], Column]


@dataclass(frozen=True)
class Constraint:
    """An assertion on a metric. Passes if the metric value is non-null and satisfies the assertion."""

    metric: Metric
    assertion: Assertion

    @property
    def name(self) -> str:
        return f"{self.metric.name}({self.metric.instance})"


@dataclass(frozen=True)
class Check:
    """A group of constraints that must all pass. Each method returns a new check with one constraint added."""

    name: str
    level: str = WARNING
    constraints: tuple[Constraint, ...] = ()

    def requires(self, metric: Metric, assertion: Assertion) -> "Check":
        return replace(
            self, constraints=(*self.constraints, Constraint(metric, assertion))
        )

    def is_complete(self, column: str) -> "Check":
        return self.has_completeness(column, _is_one)

    def has_completeness(self, column: str, assertion: Assertion) -> "Check":
        return self.requires(Completeness(column), assertion)

    def is_unique(self, columns: str | Sequence[str]) -> "Check":
        return self.has_uniqueness(columns, _is_one)

    def has_uniqueness(
        self, columns: str | Sequence[str], assertion: Assertion
    ) -> "Check":
        return self.requires(Uniqueness(columns), assertion)

    def is_non_negative(self, column: str) -> "Check":
        return self.requires(NonNegative(column), _is_one)


@dataclass(frozen=True)
class Suite:
    """The profile metrics (recorded only) and checks for one table. ``label`` tags the saved results."""

    label: str
    profile: Sequence[Metric]
    checks: Sequence[Check]


def get_required_metrics(checks: Iterable[Check]) -> list[Metric]:
    return [constraint.metric for check in checks for constraint in check.constraints]


def verify(df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()) -> DataFrame:
    """Run the checks and return one row per constraint, for the whole table or for each ``by`` group.

    The result contains ``RESULT_COLUMNS``, the metric name and value, and ``constraint_no``, a 1-based index across
    all checks. A metric shared by several constraints is computed only once.
    """
    return evaluate_checks(
        Measurements.of(df, get_required_metrics(checks), by), checks
    )


def evaluate_checks(measurements: Measurements, checks: Sequence[Check]) -> DataFrame:
    """Evaluate the checks against existing measurements, returning the same result as ``verify``."""
    check_constraints = [
        (check, constraint) for check in checks for constraint in check.constraints
    ]
    labels = struct_array_literal(
        [
            {
                "check_name": check.name,
                "check_level": check.level,
                "constraint_name": c.name,
                "metric_name": c.metric.name,
            }
            for check, c in check_constraints
        ],
        "check_name string, check_level string, constraint_name string, metric_name string",
    )
    values = {
        metric: expr(f"double({name})") for metric, name in measurements.names.items()
    }
    outcomes = array(
        *[
            struct(values[c.metric], c.assertion(values[c.metric]))
            for _, c in check_constraints
        ]
    )
    group_cols = [quoted(name) for name in measurements.by]
    exploded_outcomes = posexplode(
        outcomes.cast("array<struct<value double, holds boolean>>")
    ).alias("_place", "_outcome")
    constraints_df = (
        measurements.values.select(*group_cols, exploded_outcomes)
        .withColumns({"_label": get(labels, "_place"), "_passed": expr(_PASSED_EXPR)})
        .select(
            *group_cols,
            "_label.*",
            *alias_columns(
                constraint_no="_place + 1",
                metric_value="_outcome.value",
                constraint_status=f"if(_passed, '{SUCCESS}', '{FAILURE}')",
                constraint_message=_MESSAGE_EXPR,
            ),
        )
    )
    results_df = with_check_status(constraints_df, measurements.by)
    return results_df.select(
        *group_cols, "constraint_no", "metric_name", "metric_value", *RESULT_COLUMNS
    )


def with_check_status(constraints_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``check_status``: success if all constraints with the same check name and level pass, otherwise the level."""
    check_window = Window.partitionBy(*map(quoted, by), "check_name", "check_level")
    all_passed = expr(f"bool_and(constraint_status = '{SUCCESS}')").over(check_window)
    return constraints_df.withColumn(
        "check_status", when(all_passed, SUCCESS).otherwise(col("check_level"))
    )


def _is_one(share: Column) -> Column:
    return share == 1
