"""Helpers for building column expressions."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and keywords in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return SQL for a string literal, hex-encoded to avoid escaping. Spark folds it to a constant."""
    return f"string(X'{text.encode().hex()}')"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix a lowercase temporary column name with underscores until it is unused in all the DataFrames."""
    existing_names = {col_name.lower() for df in dfs for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


def alias_columns(**expressions: str | Column) -> list[Column]:
    """Alias each SQL string or ``Column`` with its keyword name, for use in ``select`` or ``agg``."""
    return [
        (
            expr(f"{expression} AS {quoted(name)}")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def sum_aggregates(*names: str) -> dict[str, str]:
    """Build sum expressions for ``alias_columns`` that keep the original column names."""
    return {name: f"sum({quoted(name)})" for name in names}


def struct_array_literal(rows: Sequence[Mapping[str, Any]], schema: str) -> Column:
    """Build a literal array of structs with the given DDL ``schema``."""
    return from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")


def is_finite(name: str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return expr(f"abs(double({quoted(name)})) < double('Infinity')")


def clamped_log1p(expression: str) -> str:
    """Return SQL for ``ln(1 + x)`` of a count or duration, clamping negative values to 0."""
    return f"log1p(greatest({expression}, 0))"
