"""Date keys and arithmetic on timezone-naive UTC timestamps."""

from datetime import UTC, datetime


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def date_key(date_expr: str) -> str:
    """Convert a date or timestamp to a YYYYMMDD integer key."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def month_key(date_expr: str) -> str:
    """Convert a date or timestamp to a YYYYMM integer key."""
    return f"(year({date_expr}) * 100 + month({date_expr}))"


def time_bucket_start(timestamp: str, minutes: int) -> str:
    """Floor ``timestamp`` to its bucket start, using ``minutes``-wide buckets from midnight."""
    start_minute = (
        f"int((hour({timestamp}) * 60 + minute({timestamp})) DIV {minutes} * {minutes})"
    )
    return f"(CAST(date({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, 0, {start_minute}))"


def seconds_between(start: str, end: str) -> str:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return f"CAST({end} - {start} AS DECIMAL(20,6))"
