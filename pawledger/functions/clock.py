"""Date and time helpers that use UTC regardless of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    last_day,
    lit,
    make_date,
    month,
    timestamp_add,
    unix_seconds,
    year,
)

from pawledger.functions.core import ColumnOrName

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def timestamp_literal(value: date | datetime) -> Column:
    """Return a timestamp literal. Dates are treated as midnight, and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return lit(value.replace(tzinfo=value.tzinfo or UTC))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR)


def month_index(date_col: ColumnOrName) -> Column:
    """Convert a date to a month index, where consecutive months differ by 1."""
    return year(date_col) * 12 + month(date_col) - 1


def month_end(index: Column) -> Column:
    """Return the last day of the month for a :func:`month_index` value."""
    return last_day(make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1)))


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
