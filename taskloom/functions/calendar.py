"""Date and time expressions for timezone-naive timestamps.

``date_format`` and ``timestamp_diff`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskloom.schema import UNKNOWN

# English day names, starting with Monday.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def timestamp_ntz_literal(time: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the datetime in the system time zone."""
    return F.lit(time and time.isoformat()).cast("timestamp_ntz")


def day_name(time: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(time))


def day_label(time: Column) -> Column:
    """Format the timestamp as ``yyyy-MM-dd``, or return "Unknown" if it is null."""
    return F.coalesce(time.cast("date").cast("string"), F.lit(UNKNOWN))


def month_label(time: Column) -> Column:
    """Format the timestamp as ``yyyy-MM``, or return "Unknown" if it is null."""
    return F.coalesce(time.cast("date").cast("string").substr(1, 7), F.lit(UNKNOWN))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the signed difference from ``start`` to ``end`` in fractional minutes."""
    seconds = (end - start).cast("decimal(18, 6)")
    return seconds.cast("double") / 60
