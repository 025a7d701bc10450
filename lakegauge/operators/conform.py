"""Conform DataFrames to a table's declared columns, types, nullability and clustering."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    lit,
    raise_error,
    when,
    xxhash64,
)

from lakegauge.functions.expressions import column, alias_columns, quoted, to_ddl
from lakegauge.functions.times import truncate_to_seconds, to_utc_ntz

REJECT_REASON = "reject_reason"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


@dataclass(frozen=True)
class TableSpec:
    """A table definition: ordered columns with their SQL types, nullable columns and the sort key.

    ``partition_by`` is the SQL expression for a row's time partition when the table is stored as files.
    """

    name: str
    columns: Mapping[str, str]
    nullable: frozenset[str] = frozenset()
    sort_key: tuple[str, ...] = ()
    partition_by: str = "date(execution_ts)"

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)


def enforce_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast rows to the declared schema. Validation is lazy: the first invalid row fails the action that reads it."""
    is_valid = when(col(REJECT_REASON).isNull(), True)
    error_expr = raise_error(
        concat(lit(f"a row does not fit the table {spec.name}: "), REJECT_REASON)
    )
    return _cast_to_spec(
        _with_reject_reason(df, spec).filter(is_valid.otherwise(error_expr)), spec
    )


def split_valid_and_rejected(
    df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows cast to the declared schema, and the rejected rows as is with a ``reject_reason``."""
    validated_df = _with_reject_reason(df, spec)
    return _cast_to_spec(
        validated_df.filter(f"{REJECT_REASON} IS NULL"), spec
    ), validated_df.filter(f"{REJECT_REASON} IS NOT NULL")


def cluster_by_sort_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Range-partition and sort by the table's sort key. Salting with a row hash lets a hot key span multiple files."""
    sort_cols = [column(name) for name in spec.sort_key]
    if not sort_cols:
        return df
    return df.repartitionByRange(
        *sort_cols, xxhash64(*map(quoted, df.columns))
    ).sortWithinPartitions(*sort_cols)


def _with_reject_reason(df: DataFrame, spec: TableSpec) -> DataFrame:
    source_types = dict(df.dtypes)
    missing_cols = [name for name in spec.columns if name not in source_types]
    if missing_cols:
        raise ValueError(
            f"the source of {spec.name} lacks the columns {', '.join(missing_cols)}"
        )

    reject_conditions = {}
    for name, target_type in spec.columns.items():
        value = quoted(name)
        if name not in spec.nullable:
            reject_conditions[f"{name} is null"] = f"{value} IS NULL"
        if source_types[name] != target_type:
            invalid_cast = f"try_cast({value} AS {target_type}) IS NULL"
            if target_type in _INTEGER_TYPES and source_types[name].startswith(
                ("float", "double", "decimal")
            ):
                invalid_cast = f"NOT try_cast({value} AS {target_type}) <=> {value}"
            reject_conditions[f"{name} is not a valid {target_type}"] = (
                f"{value} IS NOT NULL AND {invalid_cast}"
            )
    if not reject_conditions:
        return df.withColumn(REJECT_REASON, lit(None).cast("string"))
    when_clauses = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(reject_conditions.values())
    )
    return df.withColumn(
        REJECT_REASON,
        get(lit(list(reject_conditions)), expr(f"CASE {when_clauses} END")),
    )


def _cast_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast to the declared types. Flags become 0 or 1, and timestamps are truncated to seconds, as in the warehouse."""
    source_types = dict(df.dtypes)
    cast_exprs = {}
    for name, target_type in spec.columns.items():
        value = (
            to_utc_ntz(quoted(name))
            if source_types[name] == "timestamp" != target_type
            else quoted(name)
        )
        value = f"try_cast({value} AS {target_type})"
        cast_exprs[name] = (
            truncate_to_seconds(value) if target_type.startswith("timestamp") else value
        )
    return df.select(*alias_columns(**cast_exprs))
