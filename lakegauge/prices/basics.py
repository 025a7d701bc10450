"""Basic queries on the ``prices`` and ``price_csv`` tables, each using a single reader, metric or constraint."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lakegauge.functions.expressions import to_ddl
from lakegauge.operators.lineage import Run, with_run_metadata
from lakegauge.operators.relational import select_columns, row_count
from lakegauge.prices.rules import (
    PRICE_CHECK,
    PRICE_COLUMNS,
    PRICE_KEY,
    PRICE_PROFILE,
    SUBJECT_TABLE,
)
from lakegauge.quality.analysis import analyze
from lakegauge.quality.checks import Check, verify
from lakegauge.quality.metrics import (
    Completeness,
    Compliance,
    Distinctness,
    Maximum,
    Metric,
    Size,
    Uniqueness,
)
from lakegauge.sources.csv import (
    read_records,
    read_string_records,
    read_written_csv,
    write_csv,
)
from lakegauge.sources.csv_inference import describe_schema, infer_column_types
from lakegauge.sources.scratch import create_scratch_folder
from lakegauge.sources.tables import load_table, table_path

# A fixed run ID and timestamp keep trial runs deterministic.
SAMPLE_RUN = Run(SUBJECT_TABLE, "run-1", datetime(2025, 7, 1))


def raw_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw price files as typed records, with nulls for missing or malformed values."""
    return read_records(spark, table_path(data_dir, "price_csv"), PRICE_COLUMNS)


def raw_price_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a single schema across all raw price files."""
    raw_df = read_string_records(
        spark, table_path(data_dir, "price_csv"), list(PRICE_COLUMNS)
    )
    return describe_schema(spark, infer_column_types(raw_df))


def clean_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed raw records as well-formed CSV and read the output back."""
    output_path = f"{create_scratch_folder(spark, 'export')}/output"
    write_csv(raw_price_records(spark, data_dir), output_path)
    return read_written_csv(spark, output_path, to_ddl(PRICE_COLUMNS))


def collection_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection date of every price record, including duplicates."""
    return select_columns(_load_prices(spark, data_dir), ["collected_on"])


def price_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price records."""
    return row_count(_load_prices(spark, data_dir))


def stamped_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each delivery, with run metadata."""
    delivery_counts = _load_prices(spark, data_dir).groupBy("delivery_id").count()
    return with_run_metadata(
        delivery_counts.withColumnRenamed("count", "row_count"), SAMPLE_RUN
    )


def price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eight price quality metrics together."""
    return analyze(_load_prices(spark, data_dir), list(PRICE_PROFILE.values()))


def price_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of price records as a metric."""
    return analyze(_load_prices(spark, data_dir), _get_profile_metrics(Size))


def price_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of non-null values in each of the three key columns."""
    return analyze(_load_prices(spark, data_dir), _get_profile_metrics(Completeness))


def price_distinctness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of distinct product IDs to rows with a non-null product ID."""
    return analyze(_load_prices(spark, data_dir), _get_profile_metrics(Distinctness))


def price_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of price records whose key occurs exactly once."""
    return analyze(_load_prices(spark, data_dir), _get_profile_metrics(Uniqueness))


def price_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of price records from the main store."""
    return analyze(_load_prices(spark, data_dir), _get_profile_metrics(Compliance))


def price_maximum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum price."""
    return analyze(_load_prices(spark, data_dir), _get_profile_metrics(Maximum))


def price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the prices pass their six-constraint check, constraint by constraint."""
    return _verdicts(spark, data_dir, PRICE_CHECK)


def complete_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every price record has a non-null date, product ID and store."""
    return _verdicts(
        spark, data_dir, reduce(Check.is_complete, PRICE_KEY, Check("Complete key"))
    )


def product_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that at least 95% of price records have a product ID."""
    check = Check("Most products").has_completeness(
        "product_id", lambda completeness: completeness >= 0.95
    )
    return _verdicts(spark, data_dir, check)


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that there are no duplicate price keys."""
    check = Check("Unique key").has_uniqueness(
        PRICE_KEY, lambda uniqueness: uniqueness == 1
    )
    return _verdicts(spark, data_dir, check)


def price_sign_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no price is negative."""
    return _verdicts(spark, data_dir, Check("Sign").is_non_negative("price"))


def _get_profile_metrics(kind: type[Metric]) -> list[Metric]:
    return [metric for metric in PRICE_PROFILE.values() if isinstance(metric, kind)]


def _verdicts(spark: SparkSession, data_dir: str, check: Check) -> DataFrame:
    results = verify(_load_prices(spark, data_dir), [check])
    return results.select(
        "constraint_no",
        "constraint_name",
        "metric_value",
        "constraint_status",
        "check_status",
    )


def _load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "prices")
