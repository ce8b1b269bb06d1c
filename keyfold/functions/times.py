"""Timestamp and date expressions. Days and months use UTC regardless of the session time zone."""

from keyfold.functions.sql import literal

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Spark's casts also accept partial dates such as 2025-04, so the format is validated first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})"
)


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    anchored_pattern = literal(rf"\A{pattern}\z")
    return f"CASE WHEN {text} RLIKE {anchored_pattern} THEN try_cast({text} AS {data_type}) END"


def parse_date(text: str) -> str:
    """Parse a ``yyyy-MM-dd`` date; null if invalid."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_timestamp(text: str) -> str:
    """Parse an extended ISO 8601 timestamp with ``Z`` or a UTC offset; null if invalid."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ltz")


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width, epoch-aligned bucket containing the timestamp."""
    return f"CAST(floor(unix_seconds({timestamp}) / {bucket_seconds}) AS bigint)"


def to_utc_date(timestamp: str) -> str:
    return (
        f"date_from_unix_date(CAST({time_bucket(timestamp, SECONDS_PER_DAY)} AS int))"
    )


def truncate_to_month(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'month')"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"
