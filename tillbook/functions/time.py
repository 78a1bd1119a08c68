"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant (``timestamp``) in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def utc_wall_clock(ts: Column) -> Column:
    """An instant as a ``timestamp_ntz`` holding its UTC wall-clock time.

    Built from epoch microseconds, so it is exact in every session time zone, including
    the repeated hour when clocks go back.
    """
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def epoch_micros(wall_clock: Column) -> Column:
    """Microseconds since 1970 of a ``timestamp_ntz`` that holds a UTC wall-clock time.

    Put together from its fields, because differences of such times go through the session time zone.
    """
    days = F.datediff(F.to_date(wall_clock), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECONDS"), wall_clock)
    return (days * _MICROS_PER_DAY + F.hour(wall_clock) * _MICROS_PER_HOUR
            + F.minute(wall_clock) * F.lit(60_000_000).cast("bigint") + (seconds * 1_000_000).cast("bigint"))


def utc_instant(wall_clock: Column) -> Column:
    """The instant (``timestamp``) of a UTC wall-clock time, the same in every session time zone."""
    return F.timestamp_micros(epoch_micros(wall_clock))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` in UTC, fraction without trailing zeros."""
    return utc_wall_clock(ts).cast("string")


def iso_week_start(day: Column) -> Column:
    """Monday of the ISO week that holds ``day``."""
    return F.date_sub(day, F.weekday(day))
