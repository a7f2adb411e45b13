"""Date and time arithmetic on logger timestamps.

Logger timestamps have no time zone. Spark's `date_trunc`, `timestampdiff` and `unix_timestamp` interpret them in the
session time zone, which distorts results around daylight-saving transitions. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_TIME_TEXT = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_time(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string as a timestamp; return null for invalid input."""
    return F.when(text.rlike(_TIME_TEXT), text.try_cast("timestamp_ntz"))


def date_of(ts_col: str = "ts") -> Column:
    """Return the calendar date of a timestamp column, aliased as `date`."""
    return F.col(ts_col).cast("date").alias("date")


def month_of(ts_col: str = "ts") -> Column:
    """Return the first day of a timestamp's month, aliased as `month`."""
    return F.trunc(F.col(ts_col).cast("date"), "month").alias("month")


def minute_of_day(ts_col: str = "ts") -> Column:
    """Return the minute of the day, from 0 to 1439."""
    return F.hour(ts_col) * 60 + F.minute(ts_col)


def at_minute(date: Column, minute: Column) -> Column:
    """Build a timestamp from a date and a minute of the day."""
    return date.cast("timestamp_ntz") + F.make_dt_interval(mins=minute)


def truncate_time(ts_col: str, minutes: int) -> Column:
    """Truncate a timestamp to the start of its window. The window length, `minutes`, must divide a day evenly."""
    return at_minute(
        F.col(ts_col).cast("date"),
        F.floor(minute_of_day(ts_col) / minutes).cast("int") * minutes,
    )


def minutes_interval(minutes: int) -> Column:
    """Return an interval literal of the given number of minutes."""
    return F.expr(f"INTERVAL {minutes} MINUTES")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncating any fraction."""
    return (end - start).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(ts_col: str = "ts") -> Column:
    """Return the microseconds since 1970-01-01 00:00:00 in the logger's local time."""
    return micros_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col(ts_col))
