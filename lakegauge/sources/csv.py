"""Read CSV with headers from files or a line table, and write CSV that round-trips without losing rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, transform, when
from pyspark.sql.types import StringType, StructField, StructType

from lakegauge.functions.csv_fields import (
    unquote_field,
    is_blank,
    split_raw_fields,
    try_cast_field,
)
from lakegauge.functions.expressions import alias_columns, quoted
from lakegauge.sources.filesystem import Location
from lakegauge.sources.lines import is_line_table, read_lines

# A declared CSV schema: column name to data type, in field order.
Columns = Mapping[str, str]

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_OUTPUT_FILE_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with headers using Spark's reader. Without a schema, an extra pass infers the types.

    Fields are read by position, so the read fails if a file's header has different column names or order.
    """
    options = {"recursiveFileLookup": True, **_CSV_OPTIONS}
    df = spark.read.csv(path, schema=schema, inferSchema=schema is None, **options)
    # Spark generates names for blank and duplicate header fields, which would fail header validation for every file.
    has_generated_names = any(
        name.endswith(str(index)) for index, name in enumerate(df.columns)
    )
    if has_generated_names and not _has_valid_header(
        spark.read.csv(path, **{**options, "header": False})
    ):
        return df
    return spark.read.csv(path, schema=df.schema, enforceSchema=False, **options)


def read_string_records(
    spark: SparkSession, source: str, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Read records as strings, with null for missing and empty fields. ``column_names`` defaults to the header."""
    if not is_line_table(source):
        column_names = (
            column_names
            or spark.read.csv(source, recursiveFileLookup=True, **_CSV_OPTIONS).columns
        )
        return read_csv(spark, source, _build_string_schema(column_names))
    lines = read_lines(spark, source)
    column_names = column_names or _get_header_names(lines)
    return _split_records(lines).select(
        *alias_columns(**_build_field_exprs(column_names))
    )


def read_records(spark: SparkSession, source: str, schema: Columns) -> DataFrame:
    """Read records and cast them to ``schema``. Missing, empty and malformed fields are null; extras are ignored."""
    raw_df = read_string_records(spark, source, list(schema))
    return raw_df.select(
        *alias_columns(
            **{
                name: try_cast_field(quoted(name), dtype)
                for name, dtype in schema.items()
            }
        )
    )


def require_header(lines: DataFrame, column_names: Sequence[str]) -> None:
    """Raise ``ValueError`` if any file's header does not match ``column_names`` in order, ignoring case."""
    expected = lit([name.lower() for name in column_names])
    mismatch = (
        _parse_file_headers(lines)
        .filter(~transform("names", lambda name: lower(name)).eqNullSafe(expected))
        .first()
    )
    if mismatch is not None:
        raise ValueError(
            f"{mismatch.file_path} has the header {mismatch.names}, not {list(column_names)}"
        )


def validate_records(lines: DataFrame, schema: Columns) -> DataFrame:
    """Parse each record of a line table into typed fields and a ``reject_reason``, which is null for valid records.

    The reason is either ``field_count``, in which case all fields are null, or the name of the first malformed field.
    """
    text_exprs = {
        f"text_{index}": expr
        for index, expr in enumerate(_build_field_exprs(list(schema)).values())
    }
    cast_exprs = {
        name: f"if(has_all_fields, {try_cast_field(text_column, dtype)}, NULL)"
        for text_column, (name, dtype) in zip(text_exprs, schema.items())
    }
    reason = when(~col("has_all_fields"), "field_count")
    for text_column, name in zip(text_exprs, schema):
        reason = reason.when(
            F.expr(f"{text_column} IS NOT NULL AND {quoted(name)} IS NULL"), name
        )
    source_columns = ["file_path", "line_no", "line_text"]
    return (
        _split_records(lines)
        .select(
            *source_columns,
            *alias_columns(
                has_all_fields=f"size(fields) = {len(schema)}", **text_exprs
            ),
        )
        .select("*", *alias_columns(**cast_exprs))
        .select(*source_columns, *map(quoted, schema), reason.alias("reject_reason"))
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV, including headers. Raise ``ValueError`` if it contains anything but job output.

    Every field is quoted. Otherwise a single null or whitespace-only field would be a blank line, which readers skip.
    """
    unexpected_names = [
        name
        for name in Location(df.sparkSession, path).names()
        if not name.startswith(_OUTPUT_FILE_PREFIXES)
    ]
    if unexpected_names:
        raise ValueError(
            f"{path} is not a job's output folder: it holds {unexpected_names[0]}"
        )
    df.write.csv(path, mode="overwrite", quoteAll=True, lineSep="\n", **_CSV_OPTIONS)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read back exactly the rows written by ``write_csv``, including values that contain carriage returns."""
    return spark.read.csv(path, schema=schema, lineSep="\n", **_CSV_OPTIONS)


def _split_records(lines: DataFrame) -> DataFrame:
    records = lines.filter(f"line_no > 1 AND NOT {is_blank('line_text')}")
    return records.withColumn("fields", F.expr(split_raw_fields("line_text")))


def _build_field_exprs(column_names: Sequence[str]) -> dict[str, str]:
    return {
        name: unquote_field(f"get(fields, {index})")
        for index, name in enumerate(column_names)
    }


def _build_string_schema(column_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _has_valid_header(records: DataFrame) -> bool:
    """Return whether the first record's fields are all non-empty and unique, ignoring case."""
    fields = records.first() or ()
    return len({field.lower() for field in fields if field}) == len(fields)


def _parse_file_headers(lines: DataFrame) -> DataFrame:
    headers = lines.filter(f"line_no = 1 AND NOT {is_blank('line_text')}")
    names_expr = (
        f"transform({split_raw_fields('line_text')}, raw -> {unquote_field('raw')})"
    )
    return headers.select("file_path", *alias_columns(names=names_expr))


def _get_header_names(lines: DataFrame) -> list[str]:
    header = _parse_file_headers(lines).first()
    if header is None:
        raise ValueError("no file has a header line")
    return [name or f"_c{index}" for index, name in enumerate(header.names)]
