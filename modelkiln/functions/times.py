"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def to_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        to_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def format_utc_millis(millis: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.floor(millis / 1000), epoch).cast("string")


def parse_utc(text: Column) -> Column:
    """Parse a timestamp string, assuming UTC unless it specifies a time zone; null if invalid."""
    has_zone = text.rlike(r":\d++(?:\.\d*+)?\s*+[A-Za-z+-]")
    utc_text = F.concat(text.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
    return F.when(has_zone, text).otherwise(utc_text).try_cast("timestamp")


def start_of_utc_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), UTC)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC; naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
