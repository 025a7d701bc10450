"""Data quality, job telemetry and data lake maintenance on Spark DataFrames."""

__version__ = "0.1.0"
