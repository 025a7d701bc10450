"""Monitors for feed issues that row-level checks miss: stale store data, distribution drift and unit errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, expr, when

from lakegauge.functions.expressions import is_finite, alias_columns
from lakegauge.functions.times import month_start
from lakegauge.operators.gaps import find_date_gaps
from lakegauge.operators.joins import join_per_key
from lakegauge.operators.ordered import OrderedGroups, group_sum, sum_preceding
from lakegauge.operators.quantiles import exact_quantiles, median
from lakegauge.quality.consistency import find_minority_values


def compute_freshness(prices: DataFrame) -> DataFrame:
    """Compute each store's lag behind the latest collection date, missing days and arrival delays."""
    daily_stats = (
        prices.filter("store IS NOT NULL AND collected_on IS NOT NULL")
        .withColumn("delay", expr("datediff(date(received_at), collected_on)"))
        .groupBy("store", "collected_on")
        .agg(*alias_columns(late_rows="count_if(delay > 0)", max_delay="max(delay)"))
    )
    return find_date_gaps(
        daily_stats,
        "store",
        "collected_on",
        late_rows="sum(late_rows)",
        max_delay="max(max_delay)",
    )


def compute_monthly_drift(prices: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each store's price distributions in consecutive months."""
    group_keys = ["store", "month_start"]
    # Emit each price twice: once for its own month and once as the baseline for the next month.
    exploded_prices = (
        prices.filter(is_finite("price"))
        .filter("store IS NOT NULL AND collected_on IS NOT NULL")
        .select(
            "store",
            "price",
            *alias_columns(
                own_month=month_start("collected_on"), months_on="explode(array(0, 1))"
            )
        )
        .withColumn("month_start", add_months("own_month", "months_on"))
    )
    price_counts = exploded_prices.groupBy(*group_keys, "price").agg(
        *alias_columns(now="count_if(months_on = 0)", earlier="count_if(months_on = 1)")
    )
    cumulative_counts = OrderedGroups.of(
        price_counts, group_keys, ["price"], source=exploded_prices
    ).with_running(
        below_now=sum_preceding("now"),
        below_earlier=sum_preceding("earlier"),
        row_count=group_sum("now"),
        previous_count=group_sum("earlier"),
    )
    return (
        cumulative_counts.rows.filter("row_count > 0 AND previous_count > 0")
        .groupBy(*group_keys, "row_count", "previous_count")
        .agg(
            *alias_columns(
                distance="max(abs((below_now + now) / row_count - (below_earlier + earlier) / previous_count))"
            )
        )
    )


def find_outliers(prices: DataFrame, factor: float = 8) -> DataFrame:
    """Find positive prices that are more than ``factor`` times higher or lower than their product's median."""
    valid_prices = prices.filter(is_finite("price")).filter(
        "product_id IS NOT NULL AND price > 0"
    )
    medians = exact_quantiles(
        valid_prices, ["product_id"], median_price=median("price")
    ).drop("value_count")
    price = col("price")
    median_price = col("median_price")
    return (
        join_per_key(
            valid_prices.select(
                "collected_on", "product_id", "store", "price", "delivery_id"
            ),
            medians,
            ["product_id"],
        )
        .withColumn(
            "direction",
            when(price > factor * median_price, "high").when(
                median_price > factor * price, "low"
            ),
        )
        .filter("direction IS NOT NULL")
    )


def find_unusual_product_ids(
    prices: DataFrame, placeholder_id: int = 0, min_stores: int = 3
) -> DataFrame:
    """Find IDs that differ from the most common ID for a product name and classify them in the ``finding`` column.

    Stores are unlikely to misread an ID in the same way, so an ID reported by at least ``min_stores`` stores is treated
    as a separate product (``shared_name``). ``placeholder_id`` is always labeled ``placeholder``, and the remaining IDs
    are labeled ``misread``.
    """
    minority_ids = find_minority_values(
        prices, "product_name", "product_id", "store"
    ).withColumnRenamed("sources", "stores")
    non_placeholder_finding = when(
        col("stores") >= min_stores, "shared_name"
    ).otherwise("misread")
    finding = when(col("product_id") == placeholder_id, "placeholder").otherwise(
        non_placeholder_finding
    )
    return minority_ids.withColumn("finding", finding)
