"""Data quality metrics and checks for any table, and analysis of their history."""

from lakegauge.quality.analysis import analyze, measure
from lakegauge.quality.checks import ERROR, WARNING, Check, verify
from lakegauge.quality.metrics import (
    Completeness,
    Compliance,
    ContainedIn,
    Distinctness,
    Maximum,
    NonNegative,
    Size,
    Uniqueness,
)

__all__ = [
    "ERROR",
    "WARNING",
    "Check",
    "Completeness",
    "Compliance",
    "ContainedIn",
    "Distinctness",
    "Maximum",
    "NonNegative",
    "Size",
    "Uniqueness",
    "analyze",
    "measure",
    "verify",
]
