"""Hire times: strict parsing, calendar year filters, zone-free conversions.

Hire times are wall-clock values without a zone (``TIMESTAMP_NTZ``).  Nothing
here depends on the session time zone.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The landed hire-time format: four-digit year, one- or two-digit month, day,
# hour, minute and second, a literal T between date and time and a literal Z.
HIRE_TIME_PATTERN = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})Z\z"

# What loads accept beyond that: any decimal digit of Unicode, small letters, a day padded with a space.
LOADED_TIME_PATTERN = (r"(?i)\A\p{Nd}{4}-(?:0?[1-9]|1[0-2])-(?:[ 0]?[1-9]|[12]\p{Nd}|3[01])T"
                       r"(?:[01]?\p{Nd}|2[0-3]):[0-5]?\p{Nd}:[0-5]?\p{Nd}Z\z")
# All digits but the ASCII ones, and the ASCII digit of each one's value.
OTHER_DIGITS = "".join(c for c in map(chr, range(0x80, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd")
DIGIT_VALUES = "".join(str(unicodedata.digit(c)) for c in OTHER_DIGITS)

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_hire_time(text: Column) -> Column:
    """The wall-clock time a hire-time string names, or NULL when it is not a real one.

    The date must exist (no 30 February), the year be at least 1, the hour
    below 24 and minute and second below 60.
    """
    return F.when(text.rlike(HIRE_TIME_PATTERN) & ~text.startswith("0000"), text.try_cast("timestamp_ntz"))


def parse_loaded_time(text: Column) -> Column:
    """The wall-clock time of a hire as loads read it, or NULL when it is not a real one (see ``LOADED_TIME_PATTERN``)."""
    other = F.when(text.rlike(LOADED_TIME_PATTERN), _wall_clock(F.translate(text, OTHER_DIGITS, DIGIT_VALUES)))
    return F.coalesce(parse_hire_time(text), other)


def _wall_clock(text: Column) -> Column:
    parts = F.split(text, "[-Tt:Zz]", -1)
    year, month, day, hour, minute, second = (F.get(parts, i).try_cast("int") for i in range(6))
    in_range = (year >= 1) & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def ntz_literal(year: int, month: int = 1, day: int = 1) -> Column:
    """A ``TIMESTAMP_NTZ`` literal at midnight of the given date."""
    return F.expr(f"TIMESTAMP_NTZ'{year:04d}-{month:02d}-{day:02d} 00:00:00'")


def in_year(ts: Column, year: int) -> Column:
    """True when a wall-clock time lies in the calendar year.

    Written as a half-open range of literals so that Parquet scans can skip
    row groups by their statistics (a ``year(ts) = y`` test cannot).
    """
    return (ts >= ntz_literal(year)) & (ts < ntz_literal(year + 1))


def hire_year(ts: Column) -> Column:
    """Calendar year of a wall-clock time."""
    return F.year(ts)


def utc_instant(ts: Column) -> Column:
    """Read a wall-clock time as UTC: the instant (``TIMESTAMP``) it names there."""
    return F.timestamp_micros(epoch_micros(ts))


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock time, with no zone involved."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts)


def ntz_from_utc_instant(instant: Column) -> Column:
    """The UTC wall clock of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))
