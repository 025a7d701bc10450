"""Date and time helpers. Timestamps are timezone-naive UTC; nothing here depends on the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

MINUTE_MS = 60_000
DAY_MS = 86_400_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Intervals truncate towards zero, so measure them from a timestamp earlier than any data.
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return to_naive_utc(datetime.now(timezone.utc))


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive datetimes are assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def epoch_millis(dt: datetime) -> int:
    """Return the number of whole milliseconds since the Unix epoch."""
    return (to_naive_utc(dt) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal in UTC."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat(sep=' ')}'")


def period_number(millis: str, period_ms: int) -> str:
    """Return SQL for the index of the fixed-length period containing ``millis``. Also handles times before 1970."""
    return f"(({millis}) - pmod({millis}, {period_ms})) div {period_ms}"


def millis_to_timestamp(millis: str) -> str:
    """Return SQL that converts epoch milliseconds to a timestamp."""
    return f"({_EPOCH} + ({millis}) * INTERVAL '0.001' SECOND)"


def millis_to_date(millis: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return f"date_from_unix_date({period_number(millis, DAY_MS)})"


def to_utc_ntz(timestamp: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return f"({_EPOCH} + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND)"


def truncate_to_seconds(timestamp: str) -> str:
    """Return SQL that truncates a ``TIMESTAMP_NTZ`` to seconds. ``date_trunc`` would use the session time zone."""
    return f"({_YEAR_ONE} + CAST(bigint({timestamp} - {_YEAR_ONE}) AS INTERVAL SECOND))"


def week_start(date_expr: str) -> str:
    """Return SQL for the Monday on or before a date or timestamp."""
    return f"trunc(date({date_expr}), 'WEEK')"


def month_start(date_expr: str) -> str:
    """Return SQL for the first day of the month containing a date or timestamp."""
    return f"trunc(date({date_expr}), 'MONTH')"
