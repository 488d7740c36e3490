"""Date and timestamp expressions that take an explicit time zone.

Spark's built-in date functions depend on the session time zone. These return the same result in any session.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

LOCAL_ZONE = "America/Sao_Paulo"
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def instant(dt: datetime) -> Column:
    """Convert a Python datetime to a timestamp literal. Naive datetimes are treated as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def truncate_to_seconds(timestamp: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(timestamp))


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round a timestamp down to a multiple of `period_seconds` since the Unix epoch."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(period_seconds)))


def local_date(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the timestamp's date in the given time zone."""
    return date_from_unix_date(
        floor(_wall_clock_seconds(timestamp, zone) / DAY_SECONDS).cast("int")
    )


def local_week_start(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the Monday of the timestamp's week in the given time zone."""
    return trunc(local_date(timestamp, zone), "week")


def local_month_start(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the first day of the timestamp's month in the given time zone."""
    return trunc(local_date(timestamp, zone), "month")


def time_text(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, using the zone's UTC offset at that instant."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (epoch + _wall_clock_seconds(timestamp, zone).cast("interval second")).cast(
        "string"
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in the exact format produced by `time_text`. Return null for invalid input."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp_ltz")
    )


def recent_cutoff(now: Column) -> Column:
    """Return the cutoff after which a job counts as recent: 24 hours before `now`, truncated to seconds."""
    return timestamp_seconds(unix_seconds(now) - DAY_SECONDS)


def _wall_clock_seconds(timestamp: Column | str, zone: str) -> Column:
    return unix_seconds(from_utc_timestamp(timestamp, zone))
