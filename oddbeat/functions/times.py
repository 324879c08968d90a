"""Spark SQL expressions for event time. All use UTC, regardless of the session time zone."""

from oddbeat.functions.sql_text import string

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# yyyy-MM-dd HH:mm:ss with one to six fractional digits and no leading or trailing text.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,6}\z"


def parse_event_time(raw_timestamp: str) -> str:
    """Parse a device timestamp string as UTC, yielding null if it is malformed or out of range."""
    utc_timestamp = f"try_cast(concat({raw_timestamp}, 'Z') AS TIMESTAMP_LTZ)"
    return f"CASE WHEN {raw_timestamp} RLIKE {string(_TIMESTAMP_PATTERN)} THEN {utc_timestamp} END"


def hour_start(timestamp: str) -> str:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / {HOUR_SECONDS}) * {HOUR_SECONDS})"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from ``timestamp``."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY_SECONDS})))"


def seconds_between(start: str, end: str) -> str:
    """Compute ``end`` minus ``start`` in seconds, with microsecond precision."""
    return f"(unix_micros({end}) - unix_micros({start})) / 1e6"
