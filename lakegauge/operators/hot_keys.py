"""Detect data skew: hot keys with too many rows for a single task.

Sampling only affects how work is distributed. No rows are dropped, and results never depend on the sample.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from lakegauge.functions.expressions import quoted
from lakegauge.session import get_shuffle_partitions

# One task sorts this many rows in about a second, so a key with fewer is not worth splitting.
MIN_HOT_ROWS = 1_000_000

# Maximum number of tasks to plan for, which bounds the number of salt buckets regardless of table size.
MAX_TASKS = 10_000

_SAMPLES_PER_HOT_KEY = 400
_SAMPLES_PER_SALT_BUCKET = 50


@dataclass(frozen=True)
class SaltingPlan:
    """Salt bucket sizing for hot keys: about ``rows`` rows per bucket, and ``most`` buckets for the largest key."""

    rows: int
    most: int

    @property
    def samples(self) -> int:
        """Number of sampled rows that represent one salt bucket."""
        return min(self.rows, _SAMPLES_PER_SALT_BUCKET)

    def sample(self, df: DataFrame) -> DataFrame:
        return df.sample(fraction=self.samples / self.rows, seed=0)


def plan_salting(
    df: DataFrame, keys: Sequence[str], buckets_per_task: int
) -> SaltingPlan | None:
    """Plan ``buckets_per_task`` salt buckets per task's share of rows. Return None if no key exceeds that share."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / MIN_HOT_ROWS)
    columns = [quoted(key) for key in keys]
    sizes = (
        df.select(*columns)
        .sample(fraction=fraction, seed=0)
        .groupBy(*columns)
        .agg(count("*").alias("_size"))
    )
    total, largest = (
        size / fraction
        for size in sizes.selectExpr("nvl(sum(_size), 0)", "nvl(max(_size), 0)").first()
    )
    rows_per_task = max(
        total / min(get_shuffle_partitions(df.sparkSession), MAX_TASKS), MIN_HOT_ROWS
    )
    if largest <= rows_per_task:
        return None
    rows_per_bucket = math.ceil(rows_per_task / buckets_per_task)
    return SaltingPlan(rows_per_bucket, most=math.ceil(largest / rows_per_bucket))
