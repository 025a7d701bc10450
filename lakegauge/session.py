"""SparkSession configuration and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Tuning settings that every application on the platform is expected to use.
STANDARD_SETTINGS = {
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200MB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128MB",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.driver.memory": "5G",
}

MAX_CONCURRENT_ACTIONS = 8

_SIZE_UNITS = "kmgtp"


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return ``s3a://`` settings for an S3-compatible store. Credentials come from the default provider chain."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(
            not endpoint.startswith("http://")
        ).lower(),
    }


def event_log_settings(log_dir: str) -> dict[str, str]:
    """Return settings that enable the event log read by the telemetry jobs. ``log_dir`` must already exist."""
    return {"spark.eventLog.enabled": "true", "spark.eventLog.dir": log_dir}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with the web UI off by default. ``spark-submit`` sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={"spark.ui.enabled": "false", **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if automatic broadcasting is disabled."""
    size = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
        .removesuffix("b")
    )
    return int(size.rstrip(_SIZE_UNITS)) * 1024 ** (_SIZE_UNITS.find(size[-1]) + 1)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item concurrently, under the caller's job group, so small jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
