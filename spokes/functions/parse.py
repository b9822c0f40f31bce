"""Typed parsing of landed text columns.

Raw tables hold every business value as text. These helpers turn that text into
typed values with JVM-side expressions only, so they stay inside whole-stage
codegen, never raise under ANSI mode and never depend on the session time zone.
Anything that does not parse becomes NULL and is left to the data-quality rules.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict calendar date: four-digit year, two-digit month and day, nothing else.
_DATE_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"

# A decimal number, with an exponent if any; words such as NaN and type suffixes are not numbers.
_NUMBER_RE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Trip times: plain 'yyyy-MM-dd HH:mm:ss' (UTC wall clock) or ISO 'yyyy-MM-ddTHH:mm:ss'
# followed by Z or a +HH:MM / -HH:MM offset.
_PLAIN_TS_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
_ISO_TS_RE = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-5][0-9])"
    r"(Z|([+-])(0[0-9]|1[0-4]):([0-5][0-9]))\z"
)

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_double(col: Column | str) -> Column:
    """Text as a finite double; anything else is NULL."""
    value = _c(col).try_cast("double")
    return F.when(_c(col).cast("string").rlike(_NUMBER_RE) & (F.abs(value) < float("inf")), value)


def to_rounded_long(col: Column | str) -> Column:
    """Numeric text rounded half away from zero to a whole number; NULL otherwise."""
    return F.round(to_double(col), 0).try_cast("bigint")


def _int_at(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def to_strict_date(col: Column | str) -> Column:
    """A 'yyyy-MM-dd' text naming a real calendar day, else NULL.

    One anchored shape test, then fixed-position fields: no per-field regex work.
    """
    c = _c(col)
    ts = F.try_make_timestamp_ntz(_int_at(c, 1, 4), _int_at(c, 6, 2), _int_at(c, 9, 2), F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(_DATE_RE), ts).cast("date")


def to_utc_timestamp(col: Column | str) -> Column:
    """Trip time text as a UTC wall-clock ``timestamp_ntz``.

    'yyyy-MM-dd HH:mm:ss' is already UTC; ISO text with Z is UTC; ISO text with an
    explicit offset is local time at that offset and is shifted to UTC. Any other
    form (day-first dates, empty text, missing zone) is NULL. Both accepted shapes put
    every field at a fixed position, so after one shape test the fields are substrings.
    """
    c = _c(col)
    wall = F.try_make_timestamp_ntz(
        _int_at(c, 1, 4), _int_at(c, 6, 2), _int_at(c, 9, 2), _int_at(c, 12, 2), _int_at(c, 15, 2), _int_at(c, 18, 2)
    )
    sign = F.when(F.substring(c, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_min = F.when(F.substring(c, 20, 1) == "Z", F.lit(0)).otherwise(sign * (_int_at(c, 21, 2) * 60 + _int_at(c, 24, 2)))
    return (
        F.when(c.rlike(_PLAIN_TS_RE), wall)
        .when(c.rlike(_ISO_TS_RE), F.timestamp_add("MINUTE", -offset_min, wall))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def to_boolean_text(col: Column | str, true_values=("1", "true"), false_values=("0", "false")) -> Column:
    """Exact-text boolean: listed true and false spellings, NULL for anything else."""
    c = _c(col)
    return (
        F.when(c.isin(*true_values), F.lit(True))
        .when(c.isin(*false_values), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def ntz_literal(value: datetime | date | str) -> Column:
    """A zone-independent ``timestamp_ntz`` literal."""
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: datetime | date | str) -> Column:
    """A date literal."""
    if isinstance(value, (datetime, date)):
        value = value.strftime("%Y-%m-%d")
    return F.lit(value[:10]).cast("date")


def epoch_micros(ntz: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), _c(ntz))


def epoch_seconds(ntz: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), _c(ntz))


def utc_wall(instant: Column | str) -> Column:
    """A zoned ``timestamp`` instant as a UTC wall-clock ``timestamp_ntz``.

    Goes through epoch microseconds, so the session time zone does not matter.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(instant)), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
