"""Spark job cost telemetry: fact tables built from event logs, their rollups, and diagnostics based on run history."""
