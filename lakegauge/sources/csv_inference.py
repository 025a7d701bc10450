"""Infer CSV column types by aggregating over all values.

Each value is mapped to a bitmask of its compatible types. A column's masks are combined with bitwise AND, and the
narrowest remaining type is selected.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, mode, posexplode

from lakegauge.functions.csv_fields import (
    VALUE_PATTERNS,
    unquote_field,
    is_blank,
    split_raw_fields,
    try_cast_field,
)
from lakegauge.functions.expressions import alias_columns, quoted
from lakegauge.operators.joins import join_per_key
from lakegauge.sources.scratch import materialize
from lakegauge.sources.tables import create_metadata_df

_TYPE_BITS = {dtype: 1 << index for index, dtype in enumerate(VALUE_PATTERNS)}
_WIDER_TYPES = {"int": ("bigint", "double"), "bigint": ("double",)}


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """Return the narrowest type compatible with all values of each string column."""
    type_exprs = {
        name: _narrowest_type_expr(f"bit_and({_type_mask_expr(quoted(name))})")
        for name in df.columns
    }
    return df.agg(*alias_columns(**type_exprs)).first().asDict()


def observe_column_types(df: DataFrame, observation: Observation) -> DataFrame:
    """Attach ``observation`` to ``df``. After a full scan, it holds the same result as ``infer_column_types``."""
    mask_exprs = {
        f"_types_{index}": _type_mask_expr(quoted(name))
        for index, name in enumerate(df.columns)
    }
    type_exprs = {
        name: _narrowest_type_expr(f"bit_and({mask})")
        for name, mask in zip(df.columns, mask_exprs)
    }
    # Observation expressions are interpreted, so compute the masks in a preceding projection that uses codegen.
    return (
        df.select("*", *alias_columns(**mask_exprs))
        .observe(observation, *alias_columns(**type_exprs))
        .drop(*mask_exprs)
    )


def describe_schema(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Return the schema as a DataFrame of ``field_no``, ``column_name`` and ``data_type``."""
    rows = [
        {"field_no": field_no, "column_name": name, "data_type": dtype}
        for field_no, (name, dtype) in enumerate(column_types.items(), start=1)
    ]
    return create_metadata_df(
        spark, rows, "field_no int, column_name string, data_type string"
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer the type of each header field per file, along with that column's most common type across files."""
    field_key = ["file_path", "field_no"]
    headers = _fields(lines.filter("line_no = 1")).select(
        *field_key, *alias_columns(column_name="nvl(text, '')")
    )
    field_stats = (
        _fields(lines.filter("line_no > 1"))
        .groupBy(*field_key)
        .agg(
            *alias_columns(
                value_count="count(text)", types=f"bit_and({_type_mask_expr('text')})"
            )
        )
    )
    schemas = materialize(
        headers.join(field_stats, field_key, "left").select(
            *headers.columns,
            *alias_columns(
                value_count="nvl(value_count, 0)",
                data_type=_narrowest_type_expr("types"),
            ),
        )
    )
    most_common_types = schemas.groupBy("column_name").agg(
        mode("data_type", deterministic=True).alias("usual_type")
    )
    return join_per_key(schemas, most_common_types, ["column_name"])


def _fields(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(f"NOT {is_blank('line_text')}")
        .select(
            "file_path",
            posexplode(expr(split_raw_fields("line_text"))).alias("place", "raw"),
        )
        .select(
            "file_path", *alias_columns(field_no="place + 1", text=unquote_field("raw"))
        )
    )


def _type_mask_expr(text_expr: str) -> str:
    """Build SQL for a value's type bitmask (null for null). A non-numeric first character short-circuits to 0."""
    masks = {
        dtype: sum(
            _TYPE_BITS[compatible]
            for compatible in (dtype, *_WIDER_TYPES.get(dtype, ()))
        )
        for dtype in _TYPE_BITS
    }
    cases = " ".join(
        f"WHEN {try_cast_field(text_expr, dtype)} IS NOT NULL THEN {mask}"
        for dtype, mask in masks.items()
    )
    return f"CASE WHEN {text_expr} IS NULL THEN NULL WHEN {text_expr} < '-' OR {text_expr} >= ':' THEN 0 {cases} ELSE 0 END"


def _narrowest_type_expr(mask_expr: str) -> str:
    """Build SQL for the narrowest type in a column's mask, using string if no type matches or there are no values."""
    types_by_mask = [
        next((dtype for dtype, bit in _TYPE_BITS.items() if mask & bit), "string")
        for mask in range(2 ** len(_TYPE_BITS))
    ]
    return f"get(array{tuple(types_by_mask)}, nvl({mask_expr}, 0))"
