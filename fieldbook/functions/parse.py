"""Lenient parsing of text exports into typed columns.

The session runs with ANSI mode, where a plain cast of bad text raises.  These
helpers use the ``try_*`` family so a bad value becomes NULL and the row is
kept.  Timestamps are returned as ``timestamp_ntz``: the written wall-clock
time, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_int(col: Column | str) -> Column:
    """Text to int; letters or other non-numbers give NULL."""
    return F.col(col).try_cast("int") if isinstance(col, str) else col.try_cast("int")


def floor_hundredths(col: Column | str) -> Column:
    """A decimal number written as text, times 100 and rounded down to an int.

    Works on the digits as written, so no rounding of the number itself can move it across a
    boundary, however many digits it has.  Text that isn't such a number gives NULL.
    """
    number = r"^([+-]?)([0-9]+)(?:\.([0-9]*))?$"
    sign, whole, fraction = (F.regexp_extract(col, number, g) for g in (1, 2, 3))
    size = F.concat(whole, F.rpad(F.substring(fraction, 1, 2), 2, "0")).try_cast("int")
    beyond = F.substring(fraction, 3, 1_000_000).rlike("[1-9]").cast("int")
    return F.when(whole != "", F.when(sign == "-", -size - beyond).otherwise(size))


def to_date(col: Column | str, pattern: str) -> Column:
    """Text to date with a datetime pattern; impossible dates give NULL."""
    return F.try_to_date(col, pattern)


def to_wall_clock(col: Column | str, pattern: str) -> Column:
    """Text to a zone-less timestamp (``timestamp_ntz``) with a datetime pattern; bad text gives NULL.

    The text is parsed straight into ``timestamp_ntz``, so the written time is
    kept even in a session time zone where it falls into a daylight-saving
    gap.  The lenient parse only decides whether the text is a real time.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.try_to_timestamp(c, F.lit(pattern)).isNotNull(), F.to_timestamp_ntz(c, F.lit(pattern)))


def year_range(col: Column | str, year: int) -> Column:
    """``col`` falls in calendar ``year``, written as a half-open date range.

    A range (rather than ``year(col) = n``) can be pushed to a columnar scan
    when ``col`` is a stored date column.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & (
        c < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    )


def format_date(col: Column | str, pattern: str) -> Column:
    """A date written as text with a datetime pattern, such as ``yyyy`` or ``M``; NULL stays NULL."""
    return F.date_format(col, pattern)


def epoch_seconds_utc(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a ``timestamp_ntz`` wall-clock time read as UTC."""
    return F.unix_timestamp(ts.cast("timestamp_ntz"))


def iso_text(ts: Column) -> Column:
    """A ``timestamp_ntz`` of whole seconds written back as ``yyyy-MM-dd HH:mm:ss`` (24-hour clock)."""
    return ts.cast("timestamp_ntz").cast("string")
