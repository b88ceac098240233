"""Instants, ages and the sweep grid, in integer microseconds.

A payload timestamp counts as an instant only in the ISO-8601 UTC form
``yyyy-MM-ddTHH:mm:ss[.fraction]Z``; null, ``""``, a bare date or other
text is unparseable.  Ages are whole days truncated toward zero, computed
from elapsed microseconds (not calendar days).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Expiry defaults: a twin whose last report is 7 days old is dropped at the
# next sweep; sweeps run every 5 minutes.
TTL_DAYS = 7
SWEEP_PERIOD_MINUTES = 5


def instant_micros(text: Column) -> Column:
    """Microseconds since the epoch of an ISO-8601 UTC instant, else null."""
    return F.when(text.rlike(ISO_INSTANT),
                  F.unix_micros(text.try_cast("timestamp")))


def is_instant(text: Column) -> Column:
    return F.coalesce(instant_micros(text).isNotNull(), F.lit(False))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def whole_days(elapsed_us: Column) -> Column:
    """Whole days in an elapsed time, truncated toward zero."""
    # Remainder keeps the sign of the dividend, so this truncates toward zero.
    return ((elapsed_us - elapsed_us % F.lit(MICROS_PER_DAY))
            / F.lit(MICROS_PER_DAY)).cast("long")


def floor_to(t_us: Column, period_us: int) -> Column:
    """Largest multiple of the period at or before ``t_us``."""
    return t_us - F.pmod(t_us, F.lit(period_us))


def ceil_to(t_us: Column, period_us: int) -> Column:
    """Smallest multiple of the period at or after ``t_us``."""
    return t_us + F.pmod(-t_us, F.lit(period_us))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The first instant of a timestamp's UTC hour."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), MICROS_PER_HOUR))


def utc_hour_of_day(ts: Column) -> Column:
    """Hours since UTC midnight, with the fraction of the hour."""
    return F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(float(MICROS_PER_HOUR))
