"""Data quality rules learned from a table's historical rows, persisted, and evaluated against new data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    create_map,
    explode,
    get,
    lit,
    posexplode,
)

from lakegauge.functions.expressions import (
    column,
    struct_array_literal,
    is_finite,
    alias_columns,
)
from lakegauge.operators.quantiles import Quantile, exact_quantiles
from lakegauge.sources.versioned import VersionedTable

NOT_NULL = "not_null"
KNOWN_VALUE = "known_value"
AT_MOST = "at_most"


class Rule(NamedTuple):
    """A column-level rule. Nulls fail ``not_null`` but pass ``known_value`` and ``at_most``."""

    rule_name: str
    column_name: str
    upper_limit: float | None = None


class SuggestedRules:
    """Learned rules, their required pass percentages and the known categorical values, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._rules = VersionedTable(spark, f"{root}/rules")
        self._known_values = VersionedTable(spark, f"{root}/known_values")

    def learn(
        self,
        df: DataFrame,
        required: Sequence[str],
        categories: Sequence[str],
        amounts: Sequence[str],
        min_occurrences: int = 5,
        limit_quantile: float = 0.99,
    ) -> None:
        """Learn completeness for ``required``, frequent values for ``categories`` and upper limits for ``amounts``."""
        rules = [
            *(Rule(NOT_NULL, name) for name in required),
            *(Rule(KNOWN_VALUE, name) for name in categories),
            *(
                Rule(AT_MOST, name, _compute_upper_limit(df, name, limit_quantile))
                for name in amounts
            ),
        ]
        self._known_values.replace(
            _count_values(df, categories).filter(col("copies") >= min_occurrences)
        )
        pass_counts = _count_passing_rows(df, rules, self._known_values.read())
        self._rules.replace(
            pass_counts.select(
                *Rule._fields,
                *alias_columns(
                    required_percent="int(100 * met div nullif(row_count, 0))"
                ),
            )
        )

    def test(self, df: DataFrame) -> DataFrame:
        """Return each stored rule with its pass rate on ``df`` and whether it meets the required percentage."""
        rules_df = self._rules.read()
        # Safe to collect: there are at most three rules per column.
        rules = [Rule(*row) for row in rules_df.select(*Rule._fields).collect()]
        value_counts = _count_values(
            df, [rule.column_name for rule in rules if rule.rule_name == KNOWN_VALUE]
        )
        known_value_counts = value_counts.join(
            self._known_values.read(), ["column_name", "value_text"], "left_semi"
        )
        pass_counts = _count_passing_rows(df, rules, known_value_counts).drop(
            "upper_limit"
        )
        return rules_df.join(pass_counts, ["rule_name", "column_name"]).select(
            *rules_df.columns,
            *alias_columns(
                test_share="try_divide(met, row_count)",
                holds="100 * met >= required_percent * nullif(row_count, 0)",
            ),
        )


def _compute_upper_limit(df: DataFrame, name: str, quantile: float) -> float | None:
    amounts = df.filter(is_finite(name)).select(
        *alias_columns(column_name=lit(name), amount=column(name).cast("double"))
    )
    quantile_row = exact_quantiles(
        amounts, ["column_name"], limit=Quantile("amount", quantile)
    ).first()
    return quantile_row.limit if quantile_row else None


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    value_map = create_map(
        *[expr for name in columns for expr in (lit(name), column(name).cast("string"))]
    )
    unpivoted = df.select(
        explode(value_map.cast("map<string, string>")).alias(
            "column_name", "value_text"
        )
    )
    return (
        unpivoted.filter("value_text IS NOT NULL")
        .groupBy("column_name", "value_text")
        .agg(*alias_columns(copies="count(*)"))
    )


def _count_passing_rows(
    df: DataFrame, rules: Sequence[Rule], known_value_counts: DataFrame
) -> DataFrame:
    """Count total (``row_count``) and passing (``met``) rows per rule, given the row count of each known value."""
    rule_structs = struct_array_literal(
        [rule._asdict() for rule in rules],
        "rule_name string, column_name string, upper_limit double",
    )
    predicate_counts = (
        df.agg(
            *alias_columns(
                row_count="count(*)",
                counts=array(
                    *[count_if(_build_rule_predicate(rule)) for rule in rules]
                ),
            )
        )
        .select("row_count", posexplode("counts").alias("place", "met"))
        .withColumn("rule", get(rule_structs, "place"))
        .select("rule.*", "row_count", "met")
    )
    known_totals = known_value_counts.groupBy("column_name").agg(
        *alias_columns(rule_name=f"'{KNOWN_VALUE}'", known_rows="sum(copies)")
    )
    joined = predicate_counts.join(known_totals, ["rule_name", "column_name"], "left")
    return joined.select(
        *Rule._fields, "row_count", *alias_columns(met="met + nvl(known_rows, 0)")
    )


def _build_rule_predicate(rule: Rule) -> Column:
    value = column(rule.column_name)
    if rule.rule_name == NOT_NULL:
        return value.isNotNull()
    return (
        value.isNull()
        if rule.upper_limit is None
        else value.isNull() | (value <= rule.upper_limit)
    )
