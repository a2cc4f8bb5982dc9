"""Local hours and dates in a named time zone, using Spark's time zone rules."""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from datetime import date, datetime
from itertools import accumulate, pairwise

from pyspark.errors import DateTimeException
from pyspark.sql import DataFrame, Row, SparkSession

from footfall.functions import clock
from footfall.functions.clock import HOUR

DEFAULT_TIME_ZONE = "America/Guayaquil"


@dataclass(frozen=True)
class HourGrid:
    """Consecutively indexed hourly buckets, aligned to wall-clock hour boundaries.

    Each entry of ``starts`` begins a segment of 3600-second buckets, and ``numbers`` holds each segment's first hour
    index. A new segment is needed only where the UTC offset changes by a fraction of an hour, which makes one bucket
    longer or shorter. Defaults to UTC hours, indexed from the epoch.
    """

    numbers: tuple[int, ...] = (0,)
    starts: tuple[int, ...] = (0,)

    @classmethod
    def of_zone(
        cls, spark: SparkSession, time_zone: str, first: datetime, last: datetime
    ) -> HourGrid:
        """Build a time zone's grid from ``first`` through ``last``. Raises ``ValueError`` if the zone is unknown."""
        min_us = clock.to_micros(first) - clock.DAY
        max_us = clock.to_micros(max(first, last)) + clock.DAY

        def is_aligned(us: str) -> str:
            return f"({us} BETWEEN {min_us}L AND {max_us}L AND pmod({to_local_micros(us, time_zone)}, {HOUR}L) = 0)"

        boundaries_df = (
            spark.range(min_us, max_us + HOUR, 15 * clock.MINUTE, numPartitions=1)
            .selectExpr(f"id - pmod({to_local_micros('id', time_zone)}, {HOUR}L) AS us")
            .selectExpr(
                "us",
                f"NOT {is_aligned(f'us - {HOUR}L')} AS opens",
                f"NOT {is_aligned(f'us + {HOUR}L')} AS closes",
            )
            .filter(f"{is_aligned('us')} AND (opens OR closes)")
        )
        boundaries = sorted(set(_collect_time_zone_lookup(boundaries_df, time_zone)))
        starts = [row.us for row in boundaries if row.opens]
        ends = [row.us for row in boundaries if row.closes]
        hour_counts = [
            (end - start) // HOUR + 1 for start, end in zip(starts, ends, strict=True)
        ]
        return cls(
            tuple(accumulate(hour_counts[:-1], initial=starts[0] // HOUR)),
            tuple(starts),
        )

    def number_at(self, dt: datetime) -> int:
        """Return the index of the hour containing ``dt``."""
        us = clock.to_micros(dt)
        segment = max(bisect_right(self.starts, us) - 1, 0)
        uncapped = self.numbers[segment] + (us - self.starts[segment]) // HOUR
        return min([uncapped, *(index - 1 for index in self.numbers[segment + 1 :])])

    def utc_hours(self, hours: range) -> range:
        """Return the smallest range of UTC hour indices that covers the given grid hours."""

        def get_start_us(hour: int) -> int:
            segment = max(bisect_right(self.numbers, hour) - 1, 0)
            return self.starts[segment] + (hour - self.numbers[segment]) * HOUR

        return range(
            get_start_us(hours.start) // HOUR, -(-get_start_us(hours.stop) // HOUR)
        )

    def number(self, us: str) -> str:
        """Return the index of the hour containing ``us``, a SQL expression in epoch microseconds."""
        uncapped = [
            f"({index}L + {clock.floor_div(f'{us} - {start}L', HOUR)})"
            for index, start in zip(self.numbers, self.starts, strict=True)
        ]
        capped = [
            f"least({expr}, {stop - 1}L)"
            for expr, stop in zip(uncapped, self.numbers[1:], strict=False)
        ]
        return _piecewise(us, self.starts, [*capped, uncapped[-1]])

    def start(self, hour: str) -> str:
        """Return the start of the hour with the given index, in epoch microseconds."""
        origins = [
            start - index * HOUR
            for index, start in zip(self.numbers, self.starts, strict=True)
        ]
        return f"(({hour}) * {HOUR}L + {_piecewise(hour, self.numbers, [f'{origin}L' for origin in origins])})"

    def length(self, hour: str) -> str:
        """Return the duration of the hour with the given index, in microseconds."""
        return (
            f"({self.start(f'{hour} + 1')} - {self.start(hour)})"
            if self.starts[1:]
            else f"{HOUR}L"
        )

    def offset(self, us: str) -> str:
        """Return the offset of epoch microsecond ``us`` from the start of its hour."""
        if self.starts[1:]:
            return f"({us} - {self.start(self.number(us))})"
        return f"pmod({us} - {self.starts[0]}L, {HOUR}L)"


UTC_HOURS = HourGrid()


def to_local_micros(us: str, time_zone: str) -> str:
    """Convert epoch microseconds to wall-clock microseconds since 1970-01-01 in ``time_zone``."""
    return f"unix_micros({clock.to_local_time(f'timestamp_micros({us})', time_zone)})"


def get_local_date(
    spark: SparkSession, dt: datetime, time_zone: str | None = None
) -> date:
    """Return the local date of ``dt``. Raises ``ValueError`` if the time zone is unknown."""
    if time_zone is None:
        return dt.astimezone(clock.LOCAL_ZONE).date()
    ((day,),) = _collect_time_zone_lookup(
        spark.sql(f"SELECT {clock.local_date(clock.timestamp_literal(dt), time_zone)}"),
        time_zone,
    )
    return day


def day_start(day: str, time_zone: str) -> str:
    """Return the first instant of a local date, even if an offset transition skips or repeats midnight."""
    return f"to_utc_timestamp(timestamp_micros(unix_date({day}) * {clock.DAY}L), {clock.zone_name(time_zone)})"


def format_local_time(ts: str, time_zone: str) -> str:
    """Format the local time with its UTC offset, e.g. ``13:00-02:30``, to disambiguate hours repeated by DST."""
    local_us = to_local_micros(f"unix_micros({ts})", time_zone)
    minute_of_day = f"(pmod({local_us}, {clock.DAY}L) div {clock.MINUTE})"
    offset_minutes = f"(({local_us} - unix_micros({ts})) div {clock.MINUTE})"
    offset_args = f"IF({offset_minutes} < 0, '-', '+'), abs({offset_minutes}) div 60, abs({offset_minutes}) % 60"
    return f"format_string('%02d:%02d%s%02d:%02d', {minute_of_day} div 60, {minute_of_day} % 60, {offset_args})"


def _collect_time_zone_lookup(df: DataFrame, time_zone: str) -> list[Row]:
    try:
        return df.collect()
    except DateTimeException as error:
        raise ValueError(f"Unknown time zone: {time_zone!r}") from error


def _piecewise(value: str, bounds: tuple[int, ...], exprs: list[str]) -> str:
    cases = [
        f"WHEN {value} < {end}L THEN {expr}"
        for (_, end), expr in zip(pairwise(bounds), exprs, strict=False)
    ]
    return f"CASE {' '.join(cases)} ELSE {exprs[-1]} END" if cases else exprs[0]
