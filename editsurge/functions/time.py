"""Time expressions that do not depend on the session time zone.

All bucketing is done on epoch microseconds, so hours and minutes are UTC hours and
minutes whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_UNITS = {
    "second": MICROS_PER_SECOND, "seconds": MICROS_PER_SECOND, "s": MICROS_PER_SECOND,
    "minute": MICROS_PER_MINUTE, "minutes": MICROS_PER_MINUTE, "min": MICROS_PER_MINUTE,
    "hour": MICROS_PER_HOUR, "hours": MICROS_PER_HOUR, "h": MICROS_PER_HOUR,
    "day": 24 * MICROS_PER_HOUR, "days": 24 * MICROS_PER_HOUR, "d": 24 * MICROS_PER_HOUR,
}


def duration_micros(freq: str | int) -> int:
    """Parse a duration such as ``"1 hour"``, ``"10 minutes"``, ``"1h"`` or ``"1min"``."""
    if isinstance(freq, int):
        return freq
    text = freq.strip().lower().replace("_", " ")
    num = ""
    i = 0
    while i < len(text) and (text[i].isdigit() or text[i] == "."):
        num += text[i]
        i += 1
    unit = text[i:].strip() or "s"
    if unit not in _UNITS:
        raise ValueError(f"unknown duration unit in {freq!r}")
    return int(float(num or "1") * _UNITS[unit])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(ts: Column | str, freq: str | int = "1 hour") -> Column:
    """Floor a timestamp to a left-closed, left-labelled bin of width ``freq`` (UTC epoch)."""
    width = duration_micros(freq)
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def hour_floor(ts: Column | str) -> Column:
    return time_bucket(ts, MICROS_PER_HOUR)


def offset_in_bin(ts: Column | str, bin_freq: str | int, unit: str | int) -> Column:
    """Index of the ``unit`` sub-bin inside the ``bin_freq`` bin (minute of the hour by default)."""
    micros = F.unix_micros(_col(ts))
    within = F.pmod(micros, F.lit(duration_micros(bin_freq)))
    return F.floor(within / F.lit(duration_micros(unit))).cast("int")


def minute_of_hour(ts: Column | str) -> Column:
    return offset_in_bin(ts, MICROS_PER_HOUR, MICROS_PER_MINUTE)


def bins_between(start: Column | str, ts: Column | str, freq: str | int = "1 hour") -> Column:
    """Whole bins from ``start`` to ``ts`` (both already on bin boundaries)."""
    width = duration_micros(freq)
    return F.floor((F.unix_micros(_col(ts)) - F.unix_micros(_col(start))) / F.lit(width)).cast("long")


def utc_literal(text: str) -> Column:
    """A timestamp literal read as UTC wall time, e.g. ``"2026-03-01 00:00:00"``."""
    return utc_from_text(F.lit(text))


def utc_from_text(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.f]`` text as UTC, whatever the session zone."""
    ntz = text.try_cast("timestamp_ntz")
    # With its offset spelled out, the text is never read as local time, which a repeated
    # autumn hour would make ambiguous.
    return F.concat(F.date_format(ntz, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("+00:00")).try_cast("timestamp")


def utc_wall(ts: Column | str) -> Column:
    """UTC wall-clock time of a timestamp as ``TIMESTAMP_NTZ`` (zone-free)."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def utc_year(ts: Column | str) -> Column:
    """Calendar year of the timestamp in UTC."""
    return F.year(utc_wall(ts))


def utc_format(ts: Column | str, pattern: str) -> Column:
    """Format a timestamp's UTC wall time with a datetime pattern."""
    return F.date_format(utc_wall(ts), pattern)
