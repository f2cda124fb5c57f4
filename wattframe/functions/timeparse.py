"""Strict timestamp parsing.

Spark's parsers are lenient (``try_to_timestamp`` accepts '1704' or '12:30'),
so text is first matched against the full layout and only then parsed; the
parse itself rejects impossible calendar dates such as February 30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Naive ISO date-time with an optional fraction of 1 to 6 digits.
NAIVE_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# ISO date-time without fraction, with a zone offset or Z.
OFFSET_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"


def naive_utc_timestamp(text: Column) -> Column:
    """Parse naive ISO text as a UTC instant; null unless it is a real date and time.

    Requires the session time zone to be UTC.  Text of this layout is cast,
    which takes a fraction of the time of parsing it by a pattern.
    """
    return F.when(text.rlike(NAIVE_ISO), text.try_cast("timestamp"))


def offset_timestamp(text: Column) -> Column:
    """Parse ISO text with an offset (or Z) as an instant; null if it is not of that form."""
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(text.rlike(OFFSET_ISO), parsed)


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date of instant ``ts`` in zone ``tz`` (session zone must be UTC)."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def local_iso_with_offset(ts: Column, tz: str) -> Column:
    """``ts`` as local text yyyy-MM-dd'T'HH:mm:ss+HH:MM in zone ``tz``."""
    local = F.from_utc_timestamp(ts, tz)
    offset_s = F.unix_seconds(local) - F.unix_seconds(ts)
    sign = F.when(offset_s < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(offset_s)
    hh = F.lpad((mag / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((mag % 3600) / 60).cast("int").cast("string"), 2, "0")
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), sign, hh, F.lit(":"), mm)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, with the microsecond fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Round ``ts`` down to a multiple of ``seconds`` since 1970-01-01 UTC."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), micros))
