"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


# Largest epoch-millisecond magnitude whose microseconds fit in a long.
_MAX_MS = (1 << 63) // 1000 - 1


def ms_to_ts(ms: Column) -> Column:
    """Epoch milliseconds -> timestamp (an instant); null when out of range
    instead of failing the whole job on one damaged value."""
    return F.when(ms.between(-_MAX_MS, _MAX_MS), F.timestamp_millis(ms))


def utc_day(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond instant (null when out of range)."""
    days = F.floor(ms / F.lit(MS_PER_DAY))
    return F.when(days.between(-2_000_000, 2_000_000), F.date_from_unix_date(days.cast("int")))


def day_start_ms(day: Column) -> Column:
    """Epoch ms of a date's UTC midnight."""
    return F.unix_date(day).cast("long") * F.lit(MS_PER_DAY)


def tumbling(ts: Column, size: str) -> Column:
    """Epoch-aligned, half-open tumbling window struct<start, end>."""
    return F.window(ts, size)


def wall_clock_instant(text: Column, zone: str, millis: bool = False, sep: str = " ") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (``sep`` between date and time; with
    ``millis``, a ``.SSS`` fraction is required) as wall-clock time in ``zone``.

    Other layouts, impossible dates and times give null.  A repeated
    daylight-saving hour takes the earlier instant; a time in a skipped hour
    moves forward by the gap.  The layout is checked once, then the parts are
    taken by position.
    """
    frac = r"\.[0-9]{3}" if millis else ""
    layout = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{sep}[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}{frac}\z"

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")
    seconds = F.substring(text, 18, 6 if millis else 2).try_cast("decimal(8,3)")
    ts = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds, F.lit(zone))
    return F.when(text.rlike(layout) & (seconds < F.lit(60)), ts)


def real_date(year: Column, month: Column, day: Column) -> Column:
    """The date, or null when the parts do not form a real date."""
    midnight = F.try_make_timestamp(year, month, day, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.date_from_unix_date(F.floor(F.unix_seconds(midnight) / F.lit(86_400)).cast("int"))
