"""Profiling, validation and curation queries on the ``prices``, ``price_csv`` and ``quality_rules`` tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from lakegauge.functions.expressions import alias_columns
from lakegauge.functions.times import month_start
from lakegauge.operators.combine import union_by_name
from lakegauge.operators.relational import preview_sql
from lakegauge.prices import monitors
from lakegauge.prices.curation import CuratedPrices, ingest_csv, count_rejects_per_file
from lakegauge.prices.rules import MAIN_STORE, PRICE_CHECK, PRICE_KEY, PRICE_PROFILE
from lakegauge.quality import consistency, keys, sketches
from lakegauge.quality.analysis import measure
from lakegauge.quality.catalog import verify_catalog
from lakegauge.quality.checks import ERROR
from lakegauge.quality.dependence import compute_pairwise_dependence
from lakegauge.quality.incremental import IncrementalProfile
from lakegauge.quality.key_search import discover_keys
from lakegauge.quality.metrics import NonNegative
from lakegauge.quality.profiling import profile_columns
from lakegauge.quality.screening import DeliveryValidator, quarantine_rows
from lakegauge.quality.suggestions import SuggestedRules
from lakegauge.sources.csv_inference import infer_file_schemas
from lakegauge.sources.scratch import create_scratch_folder
from lakegauge.sources.split import SplitOutput
from lakegauge.sources.tables import load_table, table_path
from lakegauge.sources.versioned import VersionedTable

# Predicate that separates the initial load from rows that arrive later.
IS_EARLIER_ROW = "received_at < TIMESTAMP_NTZ '2025-06-01 00:00:00'"

STORE_PROFILE = {
    "row_count": PRICE_PROFILE["row_count"],
    "date_completeness": PRICE_PROFILE["date_completeness"],
    "product_completeness": PRICE_PROFILE["product_completeness"],
    "product_distinctness": PRICE_PROFILE["product_distinctness"],
    "key_uniqueness": PRICE_PROFILE["key_uniqueness"],
    "non_negative_share": NonNegative("price"),
    "max_price": PRICE_PROFILE["max_price"],
}

TOP_PRICES_SQL = """
    SELECT collected_on, product_id, store, price
    FROM {prices}
    WHERE store = :store AND price >= :least_price
    ORDER BY price DESC, collected_on NULLS LAST, product_id NULLS LAST
"""


def csv_typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid raw records to a typed table, quarantine the rest, and return both with any reject reason."""
    output = ingest_csv(
        spark,
        table_path(data_dir, "price_csv"),
        create_scratch_folder(spark, "typed-prices"),
    )
    return union_by_name([output.accepted(), output.rejected().drop("line_text")])


def raw_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records by raw file and reason, with the first affected line number."""
    return count_rejects_per_file(load_table(spark, data_dir, "price_csv"))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's column types from all its lines and compare them with the most common types."""
    return infer_file_schemas(load_table(spark, data_dir, "price_csv"))


def sql_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main store's 20 highest prices using a SQL query with named parameters."""
    return preview_sql(
        spark,
        TOP_PRICES_SQL,
        {"store": MAIN_STORE, "least_price": 10},
        prices=_load_prices(spark, data_dir),
    )


def verify_rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the prices against the rule catalog and roll the results up to a status per check."""
    results = verify_catalog(
        _load_prices(spark, data_dir), load_table(spark, data_dir, "quality_rules")
    )
    return results.select(
        "rule_id",
        "check_name",
        "check_level",
        "check_status",
        "metric_value",
        "constraint_status",
    )


def profile_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per store to trace issues to their source."""
    return measure(_load_prices(spark, data_dir), STORE_PROFILE, by=["store"])


def incremental_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative price profile for each arrival day from state that can be updated incrementally."""
    profile = IncrementalProfile(
        spark,
        create_scratch_folder(spark, "profile"),
        PRICE_PROFILE,
        period="arrival_day",
    )
    profile.add(
        _load_prices(spark, data_dir).withColumn("arrival_day", to_date("received_at"))
    )
    return profile.read()


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, value ranges and string lengths for every column of the prices table."""
    return profile_columns(_load_prices(spark, data_dir))


def column_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise statistical dependence between the dimension columns of the prices table."""
    columns = ["collected_on", "delivery_id", "product_id", "product_name", "store"]
    return compute_pairwise_dependence(_load_prices(spark, data_dir), columns)


def delivery_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery at error level, publish only those that pass, and return the validation report."""
    validator = DeliveryValidator(
        spark, create_scratch_folder(spark, "gate"), replace(PRICE_CHECK, level=ERROR)
    )
    validator.admit(_load_prices(spark, data_dir))
    return validator.report().select(
        "delivery_id",
        "row_count",
        "failed_constraints",
        "check_status",
        "published_rows",
    )


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the prices into valid and quarantined rows, and return the quarantined rows with their reject reasons."""
    output = SplitOutput(spark, create_scratch_folder(spark, "screened-prices"))
    quarantine_rows(_load_prices(spark, data_dir), PRICE_KEY, "price", output)
    return output.rejected()


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate price keys, with aggregates that distinguish repeated records from conflicting prices."""
    aggregations = {
        "deliveries": "count(DISTINCT delivery_id)",
        "distinct_prices": "count(DISTINCT price)",
        "first_received_at": "min(received_at)",
        "last_received_at": "max(received_at)",
    }
    return keys.describe_duplicates(
        _load_prices(spark, data_dir).drop("product_name"), PRICE_KEY, aggregations
    )


def prices_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier deliveries into a curated table, upsert the later ones, and return the table."""
    prices = _load_prices(spark, data_dir)
    curated = CuratedPrices(spark, create_scratch_folder(spark, "curated"))
    curated.merge(prices.filter(IS_EARLIER_ROW))
    curated.merge(prices.filter(f"NOT {IS_EARLIER_ROW}"))
    return curated.table.read()


def store_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness, date gaps and arrival delays for each store."""
    return monitors.compute_freshness(_load_prices(spark, data_dir))


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each store's price distribution."""
    return monitors.compute_monthly_drift(_load_prices(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices far from their product's median, such as those reported in cents."""
    return monitors.find_outliers(_load_prices(spark, data_dir))


def store_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store names that differ from the most common spelling only in case, surrounding spaces or Unicode form."""
    return consistency.find_spelling_variants(_load_prices(spark, data_dir), "store")


def misread_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product name's minority IDs as misread, a placeholder or a separate product."""
    return monitors.find_unusual_product_ids(_load_prices(spark, data_dir))


def discover_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate keys: minimal column sets that are nearly unique across price records."""
    return discover_keys(_load_prices(spark, data_dir))


def approx_distinctness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate product distinctness per store and month, per store and overall from stored HyperLogLog sketches."""
    group_keys = ["store", "month_start"]
    sketch_table = VersionedTable(
        spark, create_scratch_folder(spark, "product-sketches")
    )
    prices = _load_prices(spark, data_dir).withColumn(
        "month_start", expr(month_start("received_at"))
    )
    sketch_table.replace(sketches.build_hll_sketches(prices, "product_id", group_keys))
    estimates = sketches.roll_up_distinctness(sketch_table.read(), group_keys)
    return estimates.select(
        *alias_columns(grain="elt(rolled_up + 1, 'store_month', 'store', 'all')"), "*"
    ).drop("rolled_up")


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uniqueness and distinctness of the price key without counting every key."""
    return sketches.estimate_key_metrics(_load_prices(spark, data_dir), PRICE_KEY)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent values in each key column, such as high-volume stores and placeholder IDs."""
    return sketches.find_frequent_values(_load_prices(spark, data_dir), PRICE_KEY)


def suggest_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer constraints from the earlier prices and evaluate them against the later ones."""
    prices = _load_prices(spark, data_dir)
    rules = SuggestedRules(spark, create_scratch_folder(spark, "suggested-rules"))
    rules.learn(
        prices.filter(IS_EARLIER_ROW),
        required=[*PRICE_KEY, "price"],
        categories=["product_id", "store"],
        amounts=["price"],
    )
    return rules.test(prices.filter(f"NOT {IS_EARLIER_ROW}"))


def _load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "prices")
