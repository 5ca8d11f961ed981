"""UTC calendar buckets that do not depend on the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``;
reports here are defined in UTC, so they bucket the instant itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the instant, in UTC."""
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(_US_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_week(ts: Column) -> Column:
    """The Monday (UTC date) that starts the timestamp's week."""
    d = utc_day_number(ts)
    # 1970-01-01 was a Thursday: three days after a Monday.
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    us = F.unix_micros(ts.cast("timestamp"))
    return F.timestamp_micros(F.floor(us / F.lit(_US_PER_HOUR)) * F.lit(_US_PER_HOUR))
