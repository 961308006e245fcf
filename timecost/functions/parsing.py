"""Parsing of the service's text fields with native Spark expressions.

All results are independent of the session time zone: service times end in
``Z`` and are returned as UTC wall-clock ``timestamp_ntz`` values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DDTHH:MM:SS with an optional fraction of up to six digits, then Z.
SERVICE_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d(?:\.\d{1,6})?)Z\z"

# ISO-8601 time-only duration: PT, then optional hours, minutes, seconds.
DURATION_PATTERN = r"^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?\z"

MICROS_PER_DAY = 86_400_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def service_time(col) -> Column:
    """Service time text -> UTC ``timestamp_ntz``; anything malformed gives NULL.

    One pattern check, then fixed-position fields (cheaper than a regular
    expression per field); impossible dates such as Feb 30 give NULL.
    """
    c = _c(col)

    def field(pos, length, dtype="int"):
        return F.substring(c, pos, length).try_cast(dtype)

    seconds = F.substring(c, 18, F.length(c) - 18).try_cast("decimal(8,6)")
    parsed = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), seconds)
    return F.when(c.rlike(SERVICE_TIME_PATTERN), parsed)


def service_date(col) -> Column:
    """First ten characters read as a ``yyyy-MM-dd`` date; NULL if not a date."""
    c = _c(col)
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def utc_wall_clock(col) -> Column:
    """An instant (``timestamp``) as its UTC wall clock (``timestamp_ntz``)."""
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(col)), epoch)


def iso_duration_hours(col) -> Column:
    """``PT1H30M`` -> 1.500000 hours as ``decimal(12,6)``; seconds are ignored.

    At least one of H, M, S must be present; other text (``P1D``, ``PT-1H``,
    junk, empty) and NULL give NULL.
    """
    c = _c(col)

    def count(group):  # a missing part is 0; one too long to be a number of hours gives NULL
        digits = F.regexp_extract(c, DURATION_PATTERN, group)
        return F.when(digits == "", F.lit(0).cast("decimal(20,0)")).otherwise(digits.try_cast("decimal(20,0)"))

    h, m = count(1), count(2)
    value = F.round(h + m / F.lit(60).cast("decimal(2,0)"), 6).try_cast("decimal(12,6)")
    valid = c.rlike(DURATION_PATTERN) & (c != F.lit("PT"))
    return F.when(valid, value).cast("decimal(12,6)")


def elapsed_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (floor; negative if reversed)."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("bigint").try_cast("int")


def wall_clock_literal(value) -> Column:
    """A ``datetime`` as a ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def local_window_bounds(as_of, zone: str, days: int) -> tuple[Column, Column]:
    """``(start, end)`` of a trailing window as local wall-clock text with microseconds.

    ``as_of`` is a UTC ``datetime``; the end is its wall time in ``zone`` and
    the start is that time minus ``days`` days.  No zone designator is added,
    since the text is local time.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), wall_clock_literal(as_of))
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return (F.date_format(F.timestamp_add("DAY", F.lit(-days), local), fmt), F.date_format(local, fmt))
