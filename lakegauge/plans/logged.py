"""Run a job as a separate Spark application with event logging enabled, and publish telemetry from its event log."""

import os
import shlex
import subprocess
import sys
import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from lakegauge.lake.files import FileTree
from lakegauge.operators.lineage import Run
from lakegauge.plans.layout import MetricsZone
from lakegauge.plans.telemetry import publish_telemetry
from lakegauge.plans.upkeep import sync_files
from lakegauge.sources.filesystem import Location
from lakegauge.sources.scratch import create_scratch_folder, scratch_scope
from lakegauge.telemetry.events import read_event_logs
from lakegauge.warehouse.base import Warehouse

# Event log folder under both the staging and storage roots.
LOG_FOLDER = "spark-events"

# Settings a child application needs to access this application's files and to be reachable by its own executors.
_INHERITED_CONF_PREFIXES = (
    "spark.hadoop.",
    "spark.driver.host",
    "spark.driver.bindAddress",
)

_NO_EXECUTOR_LIMIT = 2**31 - 1


def run_with_event_log(
    spark: SparkSession, app_name: str, staging_root: str, command: Sequence[str]
) -> None:
    """Run a lakegauge command to completion in a new session with standard tuning, logging under ``staging_root``.

    A subprocess is required because event logging and memory can only be configured at application startup. It
    inherits the master, driver address and file system settings of ``spark``, and otherwise uses the cluster defaults.
    On a standalone cluster, ``spark`` releases its executors while the command runs; see ``executors_lent``.
    """
    log_dir = Location(spark, f"{staging_root}/{LOG_FOLDER}").make_folder()
    session_args = [
        "--standard-tuning",
        "--app-name",
        app_name,
        "--event-log-dir",
        log_dir,
    ]
    # Drop the Py4J gateway variables, which would attach the subprocess to this application's JVM.
    environment = {
        name: value
        for name, value in os.environ.items()
        if not name.startswith("PYSPARK_GATEWAY")
    }
    import_paths = [
        str(Path(__file__).parents[2]),
        *filter(None, [environment.get("PYTHONPATH")]),
    ]
    with scratch_scope(spark), _inherited_properties_file(
        spark
    ) as properties_path, executors_lent(spark):
        checkpoint_conf = (
            f"spark.checkpoint.dir={create_scratch_folder(spark, 'application')}"
        )
        conf_args = [
            "--properties-file",
            properties_path,
            "--load-spark-defaults",
            "--conf",
            checkpoint_conf,
        ]
        submit_args = shlex.join(
            ["--master", spark.sparkContext.master, *conf_args, "pyspark-shell"]
        )
        environment |= {
            "PYSPARK_SUBMIT_ARGS": submit_args,
            "PYTHONPATH": os.pathsep.join(import_paths),
        }
        subprocess.run(
            [sys.executable, "-m", "lakegauge", *session_args, *command],
            env=environment,
            check=True,
        )


@contextmanager
def executors_lent(spark: SparkSession) -> Iterator[None]:
    """On a standalone cluster, release this application's executors on entry and request new ones on exit.

    A standalone application holds all available cores, so a child application that it waits for would be starved.
    Cached data is lost with the executors and recomputed on demand; scratch space is preserved. This is a no-op with
    other masters, or with dynamic allocation, which already releases idle executors.
    """
    sc = spark.sparkContext
    is_dynamic = (
        sc.getConf().get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    if is_dynamic or not sc.master.startswith("spark://"):
        yield
        return
    # PySpark does not expose these SparkContext methods, so call them on the JVM.
    jvm_sc = spark._jsc.sc()
    locality_prefs = spark._jvm.PythonUtils.toScalaMap({})
    stop_event = threading.Event()

    def release_executors() -> None:
        # Keep polling: an executor that is still starting cannot be killed until it has registered.
        while not stop_event.is_set():
            if (executor_ids := jvm_sc.getExecutorIds()).nonEmpty():
                jvm_sc.killExecutors(executor_ids)
            stop_event.wait(1)

    jvm_sc.requestTotalExecutors(0, 0, locality_prefs)
    release_thread = threading.Thread(target=release_executors)
    release_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        release_thread.join()
        jvm_sc.requestTotalExecutors(_NO_EXECUTOR_LIMIT, 0, locality_prefs)


def publish_staged_logs(
    staging_root: str,
    storage_root: str,
    run: Run,
    zone: MetricsZone,
    warehouse: Warehouse,
    s3_endpoint: str | None = None,
) -> None:
    """Sync staged event logs to ``storage_root`` and publish telemetry from all stored logs. This is idempotent."""
    spark = warehouse.spark
    with scratch_scope(spark):
        file_trees = (
            FileTree.at(root, s3_endpoint) for root in (staging_root, storage_root)
        )
        sync_files(spark, *file_trees, [LOG_FOLDER], f"{zone.root}/plans")
        publish_telemetry(
            read_event_logs(spark, f"{storage_root}/{LOG_FOLDER}"),
            None,
            run,
            zone,
            warehouse,
        )


@contextmanager
def _inherited_properties_file(spark: SparkSession) -> Iterator[str]:
    """Write the inherited settings to a temporary properties file and yield its path.

    Only the current user can read the file, whereas command-line arguments would expose credentials to all users.
    """
    properties = spark._jvm.java.util.Properties()
    writer = spark._jvm.java.io.StringWriter()
    for name, value in spark.sparkContext.getConf().getAll():
        if name.startswith(_INHERITED_CONF_PREFIXES):
            properties.setProperty(name, value)
    properties.store(writer, None)
    with tempfile.NamedTemporaryFile(
        "w", encoding="utf-8", suffix=".properties"
    ) as file:
        file.write(writer.toString())
        file.flush()
        yield os.path.realpath(file.name)
