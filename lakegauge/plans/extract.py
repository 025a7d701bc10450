"""Extract selected columns from raw CSV and write them as CSV."""

import logging
from collections.abc import Sequence

from pyspark.sql import Observation, SparkSession

from lakegauge.operators.relational import select_columns
from lakegauge.sources.csv import read_string_records, write_csv
from lakegauge.sources.csv_inference import observe_column_types
from lakegauge.sources.filesystem import require_disjoint_paths

logger = logging.getLogger(__name__)


def extract_columns(
    spark: SparkSession,
    source: str,
    target: str,
    columns: Sequence[str],
    header: Sequence[str] | None = None,
) -> dict[str, str]:
    """Overwrite ``target`` with the raw string values of ``columns``, and return the inferred source schema.

    The schema is inferred during the write, so the source is read once and nothing is shuffled.
    """
    require_disjoint_paths(spark, source, target)
    raw_df = read_string_records(spark, source, header)
    observation = Observation()
    write_csv(
        select_columns(observe_column_types(raw_df, observation), columns), target
    )
    schema = observation.get
    logger.info("inferred schema of %s: %s", source, schema)
    return schema
