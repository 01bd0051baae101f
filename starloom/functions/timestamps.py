"""Strict timestamp parsing and elapsed-time arithmetic on TIMESTAMP_NTZ.

Source systems deliver instants as text.  Only 'YYYY-MM-DD HH:MM:SS' that
names a real calendar instant is accepted; anything else (empty text, zero
dates, 'NaT', day-first layouts, 30 February, hour 24) is malformed.  All
results are TIMESTAMP_NTZ, so nothing depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout of timestamp text: 'YYYY-MM-DD HH:MM:SS'.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MICROS_PER_HOUR = 3_600_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(instant) -> Column:
    """A TIMESTAMP_NTZ literal of a naive datetime, independent of the session time zone.

    ``F.lit(datetime)`` makes a zoned TIMESTAMP whose wall clock shifts with
    the session time zone; building the literal from its text does not.
    """
    return F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_timestamp(text: Column | str) -> Column:
    """TIMESTAMP_NTZ of well-formed text, NULL for NULL or malformed text."""
    t = _col(text)
    return F.when(t.rlike(TIMESTAMP_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def is_malformed_timestamp(text: Column | str) -> Column:
    """True when the text is present but is not a valid instant (NULL is not malformed)."""
    t = _col(text)
    return t.isNotNull() & parse_timestamp(t).isNull()


def _elapsed(start: Column | str, end: Column | str) -> Column:
    """The interval from start to end on the wall clock, whatever the session time zone."""
    return _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Complete 24-hour periods from start to end, truncated toward zero (may be negative)."""
    return F.extract(F.lit("DAY"), _elapsed(start, end)).cast("int")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from start to end (negative when end precedes start)."""
    elapsed = _elapsed(start, end)
    day, hour, minute = (F.extract(F.lit(part), elapsed).cast("long") for part in ("DAY", "HOUR", "MINUTE"))
    micros = (F.extract(F.lit("SECOND"), elapsed) * 1_000_000).cast("long")
    return (((day * 24 + hour) * 60 + minute) * 60_000_000 + micros) / F.lit(MICROS_PER_HOUR)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")
