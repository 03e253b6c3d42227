"""UTC date and time helpers, independent of the session and system time zones."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)


def as_utc(timestamp: datetime | None) -> datetime:
    """Convert to UTC. Naive datetimes are assumed to be UTC, and None returns the current time."""
    if timestamp is None:
        return datetime.now(timezone.utc)
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def to_iso_string(timestamp: datetime) -> str:
    """Format the timestamp as ISO 8601 in UTC, with microseconds and no offset."""
    return as_utc(timestamp).replace(tzinfo=None).isoformat(timespec="microseconds")


def period_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Floor the timestamp to a multiple of ``interval`` since the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval // MICROSECOND)))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return period_start(timestamp, timedelta(hours=1))


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date as a ``yyyy-MM-dd`` string."""
    one_day = timedelta(days=1)
    epoch_days = (
        F.unix_seconds(period_start(timestamp, one_day)) / one_day.total_seconds()
    )
    return F.date_from_unix_date(epoch_days.cast("int")).cast("string")
