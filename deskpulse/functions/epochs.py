"""Column expressions for epoch texts, local wall time and durations.

All arithmetic is integral and independent of the session time zone: local
time is a fixed offset from UTC, so dates and clock times are computed from
epoch seconds directly instead of through Spark's time-zone-aware functions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.config import SECONDS_PER_DAY, UTC_OFFSET_SECONDS

# An integer text: optional white space, optional minus, digits, optional white space.
INTEGER_TEXT = r"^\s*-?[0-9]+\s*$"


def is_integer_text(text: Column) -> Column:
    """True when ``text`` trimmed is an optional minus and digits fitting 64 bits; false for null."""
    return F.coalesce(text.rlike(INTEGER_TEXT) & parse_integer_text(text).isNotNull(), F.lit(False))


def parse_integer_text(text: Column) -> Column:
    """The 64-bit value of an integer text, null when it is not one.

    The pattern decides what is an integer (so '123.0' is not one); the cast,
    which ignores surrounding white space, gives its value.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))


def _two_digits(value: Column) -> Column:
    return F.lpad(value.cast("string"), 2, "0")


def clock_text(seconds: Column, pad_hours: bool = True) -> Column:
    """Render non-negative seconds as H:MM:SS, hours unbounded and zero-padded to two digits
    when ``pad_hours``; null stays null.  Built from string functions, not a formatter, so it
    stays cheap inside generated code."""
    hours = F.floor(seconds / 3600).cast("string")
    if pad_hours:
        hours = F.when(F.length(hours) < 2, F.concat(F.lit("0"), hours)).otherwise(hours)
    minutes = _two_digits(F.floor(F.pmod(seconds, F.lit(3600)) / 60))
    secs = _two_digits(F.pmod(seconds, F.lit(60)))
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), secs)


def hms(seconds: Column) -> Column:
    """Render seconds as HH:MM:SS (hours may exceed two digits); null stays null."""
    return clock_text(seconds, pad_hours=True)


def local_seconds(epoch: Column, offset: int = UTC_OFFSET_SECONDS) -> Column:
    """Epoch seconds shifted to local wall-clock seconds; null beyond the 64-bit range."""
    return F.try_subtract(epoch, F.lit(offset))


def local_date(epoch: Column, offset: int = UTC_OFFSET_SECONDS) -> Column:
    """Local calendar date of an epoch."""
    days = F.floor(local_seconds(epoch, offset) / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days)


def local_hour(epoch: Column, offset: int = UTC_OFFSET_SECONDS) -> Column:
    """Local hour of day (0-23) of an epoch."""
    return F.floor(F.pmod(local_seconds(epoch, offset), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


_NTZ_EPOCH = _dt.datetime(1970, 1, 1)


def ntz_literal(value: _dt.datetime | _dt.date) -> Column:
    """A zone-less timestamp literal of a wall time (a date means its midnight).

    Built from text: a Python datetime literal is a zoned timestamp, and casting
    it to a zone-less one would shift it by the session time zone.
    """
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


# Seconds from 1970 to the beginning of year 1 and to the last moment that 64 bits of microseconds hold.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 9_223_372_036_854


def ntz_from_seconds(seconds: Column) -> Column:
    """A zone-less timestamp that is ``seconds`` after 1970-01-01 00:00:00; null beyond the range of timestamps."""
    days = F.floor(seconds / F.lit(SECONDS_PER_DAY)).try_cast("int")
    rest = F.pmod(seconds, F.lit(SECONDS_PER_DAY)).try_cast("decimal(18,6)")
    moment = ntz_literal(_NTZ_EPOCH) + F.make_dt_interval(days=days, secs=rest)
    return F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), moment)


def local_wall_time(epoch: Column, offset: int = UTC_OFFSET_SECONDS) -> Column:
    """Local wall time of an epoch as a zone-less timestamp."""
    return ntz_from_seconds(local_seconds(epoch, offset))


def seconds_since_epoch(ts_ntz: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less timestamp."""
    return F.timestamp_diff("SECOND", ntz_literal(_NTZ_EPOCH), ts_ntz)


def epoch_of_local(ts_ntz: Column, offset: int = UTC_OFFSET_SECONDS) -> Column:
    """Epoch seconds of a local wall time."""
    return seconds_since_epoch(ts_ntz) + F.lit(offset)


def whole_days(seconds: Column) -> Column:
    """Whole days of a duration, rounded down."""
    return F.floor(seconds / F.lit(SECONDS_PER_DAY))


def month_text(day: Column) -> Column:
    """yyyy-MM of a date."""
    return F.date_format(day, "yyyy-MM")
