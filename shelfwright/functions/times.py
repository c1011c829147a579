"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

`date_trunc`, `unix_timestamp` and `timestampdiff` use the session time zone and are off by an hour
around DST transitions. These expressions use intervals, which are independent of the time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    format_string,
    lit,
    to_date,
    trunc,
    when,
)

# The timestamp that jobs treat as "now" unless the caller provides one.
DEFAULT_AS_OF = datetime(2024, 7, 1)
# Default training cutoff: models train on earlier data and score the rest.
DEFAULT_TRAINING_END = datetime(2024, 6, 1)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day(value: date) -> Column:
    """Create a date literal."""
    return lit(value.isoformat()).cast("date")


def parse_us_date(text: Column) -> Column:
    """Parse a date in strict `MM/dd/yyyy` format; return null if it is invalid."""
    month = text.substr(1, 2)
    day = text.substr(4, 2)
    year = text.substr(7, 4)
    is_well_formed = text.rlike(r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z")
    return when(is_well_formed, concat_ws("-", year, month, day).try_cast("date"))


def format_us_date(value: Column) -> Column:
    """Format a date as `MM/dd/yyyy`."""
    return format_string("%02d/%02d/%04d", F.month(value), F.day(value), F.year(value))


def whole_units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Count the units from `start` to `end`, rounded down; negative if `end` is earlier."""
    elapsed = end - start
    units = call_function("div", elapsed, lit(unit))
    return units - (lit(unit) * units > elapsed).cast("long")


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the bucket containing the timestamp, counted from a midnight origin."""
    return call_function("div", timestamp - timestamp_ntz_lit(datetime.min), lit(width))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the given bucket."""
    return timestamp_ntz_lit(datetime.min) + lit(width) * bucket_index


def hour_start(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return time_bucket_start(time_bucket_index(timestamp, HOUR), HOUR)


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")
