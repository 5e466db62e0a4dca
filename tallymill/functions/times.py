"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``date_trunc`` and ``timestamp_diff`` first convert to a zoned timestamp, which shifts wall-clock
times that fall into a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60


def minutes(count: int | Column) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.make_dt_interval(mins=F.lit(count))


def hours(count: int | Column) -> Column:
    """Return an interval of ``count`` hours."""
    return F.make_dt_interval(hours=F.lit(count))


def to_calendar_date(ts: Column) -> Column:
    """Return the date part of the timestamp, without time zone conversion."""
    return ts.cast("date")


def hour_start(ts: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return to_calendar_date(ts).cast("timestamp_ntz") + hours(F.hour(ts))


def time_bucket(ts: Column, width_minutes: int) -> Column:
    """Return the index of the fixed-width bucket containing ``ts``, counted from the Unix epoch."""
    epoch_day = F.unix_date(to_calendar_date(ts)).cast("bigint")
    return F.floor(
        (epoch_day * MINUTES_PER_DAY + F.hour(ts) * 60 + F.minute(ts)) / width_minutes
    )
