"""Time arithmetic in integer microseconds, independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta, timezone

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Business ("local") time is a fixed UTC-5 offset with no DST, unless a time zone is specified.
LOCAL_OFFSET = -5 * HOUR
LOCAL_ZONE = timezone(timedelta(microseconds=LOCAL_OFFSET))

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)

# A half-open interval [start, end) in epoch microseconds. The sentinels lie outside the range of stored timestamps.
Period = tuple[int, int]
EARLIEST, LATEST = -(2**58), 2**58


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds."""
    duration = value if isinstance(value, timedelta) else instant(value) - EPOCH
    return duration // timedelta(microseconds=1)


def from_micros(epoch_us: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_us)


def instant(value: datetime | str | None = None) -> datetime:
    """Convert a datetime or ISO-8601 string to an aware datetime. Naive values are local time; ``None`` is now."""
    if value is None:
        return datetime.now(UTC)
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt if dt.tzinfo else dt.replace(tzinfo=LOCAL_ZONE)


def before(dt: datetime, duration: timedelta) -> datetime:
    """Subtract ``duration`` from ``dt``, clamping the result to ``MIN_TIMESTAMP``."""
    return from_micros(
        max(to_micros(dt) - to_micros(duration), to_micros(MIN_TIMESTAMP))
    )


def truncate_to_hour(value: datetime | str) -> datetime:
    """Truncate ``value`` to the start of its hour."""
    return from_micros(to_micros(instant(value)) // HOUR * HOUR)


def local_midnight(day: date) -> datetime:
    """Return the start of ``day`` in local time."""
    return datetime.combine(day, time(), LOCAL_ZONE)


def timestamp_literal(dt: datetime) -> str:
    """Format ``dt`` as a SQL constant that supports predicate pushdown."""
    return f"timestamp_micros({to_micros(dt)}L)"


def in_periods(ts: str, periods: Iterable[Period]) -> str:
    """Build a pushdown-friendly predicate for ``ts`` being in any period, merging overlapping and adjacent ones."""
    merged: list[list[int]] = []
    for start, end in sorted(periods):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    def build_range_predicate(start: int, end: int) -> str:
        bounds = [(">=", start)] * (start > EARLIEST) + [("<", end)] * (end < LATEST)
        return (
            " AND ".join(
                f"{ts} {op} timestamp_micros({bound}L)" for op, bound in bounds
            )
            or "true"
        )

    return f"({' OR '.join(build_range_predicate(*period) for period in merged) or 'false'})"


def floor_div(value: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"((({value}) - pmod({value}, {divisor}L)) div {divisor}L)"


def ceil_div(value: str, divisor: int) -> str:
    """Divide integers, rounding toward positive infinity."""
    return floor_div(f"({value}) + {divisor - 1}L", divisor)


def ceil_to(value: str, step: int) -> str:
    """Round ``value`` up to a multiple of ``step``."""
    return f"({ceil_div(value, step)} * {step}L)"


def floor_to(ts: str, step: int) -> str:
    """Round ``ts`` down to the start of its ``step``-microsecond bucket."""
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {step}L))"


def add_micros(ts: str, offset_us: int) -> str:
    """Add ``offset_us`` microseconds to ``ts``."""
    return f"timestamp_micros(unix_micros({ts}) + {offset_us}L)"


def micros_between(start: str, end: str) -> str:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the fractional number of seconds from ``start`` to ``end``."""
    return f"({micros_between(start, end)} / 1e6D)"


def utc_date(ts: str) -> str:
    """Return the date of ``ts`` in UTC."""
    return f"date_from_unix_date(int({floor_div(f'unix_micros({ts})', DAY)}))"


def utc_hour(ts: str) -> str:
    """Return the hour of the day in UTC, 0 to 23."""
    return f"int(pmod(unix_micros({ts}), {DAY}L) div {HOUR}L)"


def zone_name(tz: str) -> str:
    """Quote a time zone name as a SQL literal. Raises ``ValueError`` if the name is malformed."""
    if not re.fullmatch(r"[A-Za-z][\w/+-]*", tz):
        raise ValueError(f"Unknown time zone: {tz!r}")
    return f"'{tz}'"


def to_local_time(ts: str, tz: str | None = None) -> str:
    """Shift ``ts`` so its UTC fields give the wall-clock time in ``tz``, or in business time by default."""
    return (
        add_micros(ts, LOCAL_OFFSET)
        if tz is None
        else f"from_utc_timestamp({ts}, {zone_name(tz)})"
    )


def local_date(ts: str, tz: str | None = None) -> str:
    """Return the date of ``ts`` in local time."""
    return utc_date(to_local_time(ts, tz))


def local_hour(ts: str, tz: str | None = None) -> str:
    """Return the hour of the day in local time, 0 to 23."""
    return utc_hour(to_local_time(ts, tz))


def local_minute(ts: str, tz: str | None = None) -> str:
    """Return the minute of the hour in local time, 0 to 59."""
    return f"int(pmod(unix_micros({to_local_time(ts, tz)}), {HOUR}L) div {MINUTE}L)"


def local_weekday(ts: str, tz: str | None = None) -> str:
    """Return the ISO weekday in local time, 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({local_date(ts, tz)}) + 1)"


def week_start(ts: str, tz: str | None = None) -> str:
    """Return the local Monday on or before ``ts``."""
    return f"date_sub({local_date(ts, tz)}, weekday({local_date(ts, tz)}))"


def iso_utc(ts: str) -> str:
    """Format ``ts`` as an ISO-8601 UTC string with microsecond precision and a Z suffix."""
    offset_us = f"pmod(unix_micros({ts}), {HOUR}L)"
    return (
        f"format_string('%sT%02d:%02d:%02d.%06dZ', string({utc_date(ts)}), {utc_hour(ts)}, "
        f"{offset_us} div {MINUTE}, {offset_us} % {MINUTE} div {SECOND}, {offset_us} % {SECOND})"
    )
