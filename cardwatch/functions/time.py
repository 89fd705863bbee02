"""Calendar and epoch expressions on transaction timestamps.

Every result is computed in UTC from whole epoch seconds with integer
arithmetic, so the session time zone never changes an answer and the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600
# 1970-01-01 was a Thursday, weekday 5 when Sunday is 1.
_EPOCH_WEEKDAY_OFFSET = 4


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC of a timestamp, fractions dropped."""
    return F.unix_seconds(_col(ts))


def hour_of_day(ts: str | Column) -> Column:
    """UTC hour 0-23; null for a null time."""
    s = epoch_seconds(ts)
    return F.floor(F.pmod(s, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("bigint")


def day_of_week(ts: str | Column) -> Column:
    """UTC weekday, 1 for Sunday through 7 for Saturday; null for a null time."""
    days = F.floor(epoch_seconds(ts) / SECONDS_PER_DAY)
    return (F.pmod(days + _EPOCH_WEEKDAY_OFFSET, F.lit(7)) + 1).cast("bigint")


def night_flag(ts: str | Column) -> Column:
    """1 from 00:00:00 to 06:59:59 UTC, else 0; a null time gives 0."""
    return F.when(hour_of_day(ts) <= 6, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def weekend_flag(ts: str | Column) -> Column:
    """1 on a UTC Saturday or Sunday, else 0; a null time gives 0."""
    return F.when(day_of_week(ts).isin(1, 7), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
