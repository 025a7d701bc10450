"""Entry point for ``spark-submit`` and ``python -m lakegauge``."""

from pyspark.sql import SparkSession

from lakegauge.cli import main

try:
    main()
finally:
    # Stop explicitly, or the JVM will only finalize the event log and release executors after this process exits.
    if session := SparkSession.getActiveSession():
        session.stop()
