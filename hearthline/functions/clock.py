"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``timestampdiff`` and ``unix_micros`` first convert to the session time zone,
which shifts readings that fall in a daylight saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Periods are counted from the earliest representable midnight, so indices are never negative.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# An ISO date with an optional time (group 1); the time may be followed by a UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"^((?!0000)\d{4}-\d\d-\d\d(?:\z|[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?))"
    r"(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def interval(duration: timedelta) -> Column:
    """Convert ``duration`` to a day-time interval."""
    seconds, microseconds = divmod(duration // MICROSECOND, 1_000_000)
    return F.expr(f"INTERVAL '{seconds}.{microseconds:06d}' SECOND")


def period_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the clock-aligned period of the given duration that contains ``ts``."""
    return F.call_function("div", _to_column(ts) - F.expr(_ORIGIN), interval(duration))


def period_start(index: Column | str, duration: timedelta) -> Column:
    """Return the start timestamp of a period; the inverse of :func:`period_index`."""
    return F.expr(_ORIGIN) + interval(duration) * _to_column(index)


def floor_to(ts: Column | str, duration: timedelta) -> Column:
    """Truncate ``ts`` to the start of its clock-aligned period."""
    return period_start(period_index(ts, duration), duration)


def microseconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.call_function(
        "div", _to_column(end) - _to_column(start), interval(MICROSECOND)
    )


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` in the given unit, including fractions."""
    return microseconds_between(start, end) / (unit // MICROSECOND)


def date_of(ts: Column | str) -> Column:
    """Return the calendar date of ``ts``."""
    return _to_column(ts).cast("date")


def is_in_date_range(ts: Column | str, start_date: date, end_date: date) -> Column:
    """Check whether ``ts`` is in the inclusive date range. Supports predicate pushdown."""
    start, end = (F.lit(day).cast("timestamp_ntz") for day in (start_date, end_date))
    return (_to_column(ts) >= start) & (_to_column(ts) < end + interval(DAY))


def month_no(ts: Column | str) -> Column:
    """Return the month of the year, from 1 to 12."""
    return F.month(ts).cast("bigint")


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month containing ``ts``."""
    return F.trunc(date_of(ts), "month")


def parse_timestamp(text: Column | str, pattern: str | None = None) -> Column:
    """Parse ``text`` as a ``TIMESTAMP_NTZ``, returning null if it is invalid.

    Accepts ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm``, with
    optional seconds, fraction and UTC offset. The offset is ignored. ``pattern`` is a fallback
    Spark datetime pattern for producers that do not send ISO timestamps.
    """
    local_part = F.nullif(F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1), F.lit(""))
    iso_ts = local_part.try_cast("timestamp_ntz")
    if pattern is None:
        return iso_ts
    ts_json = F.to_json(F.struct(_to_column(text).alias("ts")))
    fallback_ts = F.from_json(
        ts_json, "ts timestamp_ntz", {"timestampNTZFormat": pattern}
    )["ts"]
    return F.coalesce(iso_ts, fallback_ts)
