"""Schema and data quality rules for the price feed."""

from lakegauge.quality.checks import WARNING, Check, Suite
from lakegauge.quality.metrics import (
    Completeness,
    Compliance,
    Distinctness,
    Maximum,
    Size,
    Uniqueness,
)

PRICE_COLUMNS = {
    "collected_on": "date",
    "product_id": "bigint",
    "product_name": "string",
    "store": "string",
    "price": "double",
}
DELIVERED_COLUMNS = {
    **PRICE_COLUMNS,
    "delivery_id": "bigint",
    "received_at": "timestamp_ntz",
}
PRICE_KEY = ("collected_on", "product_id", "store")

# The highest-volume store; the store_compliance metric tracks its fraction of rows.
MAIN_STORE = "ARMAZEM_VELUNDO_70001"

PRICE_PROFILE = {
    "row_count": Size(),
    "date_completeness": Completeness("collected_on"),
    "product_completeness": Completeness("product_id"),
    "store_completeness": Completeness("store"),
    "product_distinctness": Distinctness("product_id"),
    "key_uniqueness": Uniqueness(PRICE_KEY),
    "store_compliance": Compliance("store", f"store IN ('{MAIN_STORE}')"),
    "max_price": Maximum("price"),
}

PRICE_CHECK = (
    Check("Exemple Check", WARNING)
    .is_complete("collected_on")
    .is_complete("product_id")
    .is_complete("store")
    .is_unique(PRICE_KEY)
    .has_completeness("product_id", lambda completeness: completeness >= 0.95)
    .is_non_negative("price")
)

# Dashboards use these names to look up the feed's runs and saved metrics.
SUBJECT_TABLE = "teste"
PRICE_SUITE = Suite("exemple", tuple(PRICE_PROFILE.values()), (PRICE_CHECK,))
