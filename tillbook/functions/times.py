"""Time arithmetic in UTC, independent of the Spark session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# A record is late if it arrives more than this many seconds after its event time.
LATE_AFTER = 48 * HOUR


def parse_utc_timestamp(column: str) -> Column:
    """Parse a column of timezone-naive timestamp strings as UTC, returning null if invalid.

    Adding a zone suffix to each row doubles the cost, so it is skipped when the session is in UTC.
    """
    utc_expr = (
        f"if(current_timezone() IN ('UTC', 'Etc/UTC'), {column}, concat({column}, 'Z'))"
    )
    return F.expr(f"try_cast({utc_expr} AS timestamp_ltz)")


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the period containing `timestamp`, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def sold_before(cutoff_date: date) -> Column:
    """Check whether a valid record is dated before `cutoff_date`.

    Valid timestamps sort lexicographically. Filtering on the raw string allows predicate pushdown,
    whereas filtering on the derived date does not.
    """
    return F.col("event_ts") < cutoff_date.isoformat()


def event_month() -> Column:
    """Truncate `event_date` to the first day of its month."""
    return F.trunc("event_date", "month").alias("event_month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_since_event(end: Column | str) -> Column:
    """Return the seconds from `event_time` (which has second precision) to `end`, rounded down."""
    return F.unix_seconds(end) - F.unix_seconds("event_time")


def is_late_arrival() -> Column:
    """Check whether `received_at` is more than `LATE_AFTER` seconds after `event_time`."""
    return micros_between("event_time", "received_at") > LATE_AFTER * MICROS_PER_SECOND
