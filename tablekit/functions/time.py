"""Timestamp helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


_YEAR_1, _YEAR_10000 = -62_135_596_800, 253_402_300_800  # in epoch seconds


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """Epoch seconds (integer or fractional) as a naive UTC timestamp, microsecond precision.

    Times outside the years 1 to 9999, such as epoch milliseconds, are NULL.
    """
    value = seconds.cast("double")
    micros = F.round(F.when((value >= _YEAR_1) & (value < _YEAR_10000), value) * F.lit(1_000_000)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def iso_utc_to_ntz(text: Column) -> Column:
    """ISO-8601 text with a UTC designator ('Z' or +00:00) as a naive UTC timestamp.

    Anything but a full date and time in UTC is NULL.
    """
    full = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|z|[+-]00:?00)$"
    stripped = F.regexp_replace(F.trim(text), r"(Z|z|[+-]00:?00)$", "")
    return F.when(F.trim(text).rlike(full), stripped.try_cast("timestamp_ntz"))


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a naive timestamp, without any time zone.

    (``timestamp_diff`` and ``unix_micros`` pass naive timestamps through the session zone; the
    difference of two naive timestamps is an exact day-time interval.)
    """
    interval = ts - _epoch_ntz()
    return (interval.cast("interval second").cast("decimal(24,6)") * F.lit(1_000_000)).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from start to end (negative when end is earlier), without any time zone."""
    return ntz_micros(end) - ntz_micros(start)


def month_label(ts: Column) -> Column:
    """'yyyy-MM' label of a naive timestamp or date (no time zone involved)."""
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def trunc_hour(ts: Column) -> Column:
    """A naive timestamp truncated to its hour, computed without any time zone.

    (``date_trunc`` turns a naive timestamp into a zoned one and truncates in the session zone.)
    """
    hour_us = 3_600_000_000
    micros = ntz_micros(ts)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(hour_us)), _epoch_ntz())
