"""Immutable data quality metric definitions, computed together by ``analysis.measure``.

A metric is null when there is no data to measure, or when its columns are missing or have an incompatible type.
NaN is treated as non-null, non-negative and greater than every number.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr
from pyspark.sql.types import DataType, NumericType, StringType

from lakegauge.functions.expressions import quoted, text_literal


class Metric:
    """Base class for a numeric metric on a table or a subset of its columns."""

    columns: tuple[str, ...] = ()
    column_type: type[DataType] = DataType

    @property
    def name(self) -> str:
        return type(self).__name__

    @property
    def instance(self) -> str:
        """The metric's target: comma-separated column names, or ``*`` for the whole table."""
        return ",".join(self.columns) or "*"

    @property
    def entity(self) -> str:
        return {0: "Dataset", 1: "Column"}.get(len(self.columns), "Multicolumn")

    def applies_to(self, df: DataFrame) -> bool:
        types = {field.name: field.dataType for field in df.schema}
        return all(
            isinstance(types.get(name), self.column_type) for name in self.columns
        )


class ScanMetric(Metric, ABC):
    """A single-aggregate metric. Scan metrics share one table scan, and their partial aggregates can be merged."""

    merge = "sum"
    is_share = True

    @abstractmethod
    def tally(self) -> Column | str:
        """Return the aggregate expression. For ratio metrics, this counts the matching rows."""


@dataclass(frozen=True)
class Size(ScanMetric):
    """The number of rows."""

    is_share = False

    def tally(self) -> str:
        return "count(*)"


@dataclass(frozen=True)
class ColumnMetric(ScanMetric, ABC):
    column: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)


class Completeness(ColumnMetric):
    """The fraction of rows in which the column is not null."""

    def tally(self) -> str:
        return f"count({quoted(self.column)})"


class NonNegative(ColumnMetric):
    """The fraction of rows with a non-negative value. Nulls pass because completeness is measured separately."""

    column_type = NumericType

    def tally(self) -> str:
        return f"count(*) - count_if({quoted(self.column)} < 0)"


class Maximum(ColumnMetric):
    """The maximum value of a numeric column."""

    column_type = NumericType
    merge = "max"
    is_share = False

    def tally(self) -> str:
        return f"double(max({quoted(self.column)}))"


@dataclass(frozen=True)
class ContainedIn(ColumnMetric):
    """The fraction of rows in which a string column has one of the allowed values. Nulls never match."""

    allowed: tuple[str, ...]
    column_type = StringType

    def tally(self) -> str:
        return f"count_if({quoted(self.column)} IN ({', '.join(map(text_literal, self.allowed)) or 'NULL'}))"


@dataclass(frozen=True)
class Compliance(ScanMetric):
    """The fraction of rows that satisfy a SQL predicate, reported under ``rule_name``."""

    rule_name: str
    predicate: str
    entity = "Column"

    @property
    def instance(self) -> str:
        return self.rule_name

    def applies_to(self, df: DataFrame) -> bool:
        try:
            return bool(df.filter(self.predicate).columns)
        except AnalysisException:
            return False

    def tally(self) -> Column:
        return count_if(expr(self.predicate))


class MatchingRows(Compliance):
    """The number of rows that satisfy a SQL predicate."""

    is_share = False


@dataclass(frozen=True, init=False)
class KeyMetric(Metric):
    """A metric computed from key frequencies. Metrics on the same columns share one frequency table.

    Nulls compare equal, and rows whose key columns are all null are excluded from both numerator and denominator.
    """

    columns: tuple[str, ...]
    numerator = ""

    def __init__(self, columns: str | Sequence[str]):
        object.__setattr__(
            self,
            "columns",
            (columns,) if isinstance(columns, str) else tuple(dict.fromkeys(columns)),
        )

    def applies_to(self, df: DataFrame) -> bool:
        return bool(self.columns) and super().applies_to(df)


class Distinctness(KeyMetric):
    """The number of distinct keys divided by the number of rows with a key."""

    numerator = "distinct_keys"


class Uniqueness(KeyMetric):
    """The number of keys that occur exactly once divided by the number of rows with a key."""

    numerator = "once_keys"


@dataclass(frozen=True)
class InvalidMetric(Metric):
    """Placeholder for an invalid metric definition, so that its constraint fails while the others still run."""

    declared_name: str
    columns: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.declared_name

    def applies_to(self, df: DataFrame) -> bool:
        return False
