"""Hourly occupancy, dwell and entries per zone, computed in a fixed number of passes for any time range.

A zone's *level* is the running sum of its events over all history. Hours are represented as integers
counted from the epoch and converted to ``hour_utc`` on output. A *span* table
(``zone_id, first_hour, last_hour``) specifies the hours to compute for each zone.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.functions.clock import HOUR
from footfall.functions.hours import UTC_HOURS, HourGrid
from footfall.operators.ordered import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    event_slice,
    hash_prefixed_keys,
    over,
)
from footfall.operators.visits import EVENT_SIGN, TRACK_KEY, presence_changes

HOUR_UTC = f"timestamp_micros(hour * {HOUR}L) AS hour_utc"

# Unlike the standard metrics, these also cover the interval before the hour's first event.
FULL_HOUR_OCCUPANCY = (
    f"(start * {HOUR}D + coalesce(area, 0)) / {HOUR}D AS avg_occupancy",
    "start + IF(first_offset = 0, peak, greatest(peak, 0)) AS max_occupancy",
)


class BoundaryState(NamedTuple):
    """Aggregates of the events outside a range of ``hours`` that are needed to compute its metrics."""

    hours: range
    # Rows of ``zone_id, net`` that sum to each zone's level before the range.
    levels: DataFrame
    # ``zone_id, track_id, earlier_enters, later_exits``; must cover every track with an exit at or after the range start.
    tracks: DataFrame


def standard_occupancy(grid: HourGrid = UTC_HOURS) -> tuple[str, str]:
    """Return SQL for mean and peak occupancy from the hour's first event; hours with no events use the starting level."""
    return (
        f"coalesce((start * double({grid.length('hour')} - first_offset) + area) / {HOUR}D, start) AS avg_occupancy",
        "start + coalesce(peak, 0) AS max_occupancy",
    )


def hour_number(ts: str) -> str:
    """Return SQL for the number of the hour containing ``ts``."""
    return clock.floor_div(f"unix_micros({ts})", HOUR)


def hours_between(
    first_hour: datetime, last_hour: datetime, grid: HourGrid = UTC_HOURS
) -> range:
    """Return the hour numbers from the hour containing ``first_hour`` through the one containing ``last_hour``."""
    hours = range(grid.number_at(first_hour), grid.number_at(last_hour) + 1)
    if not hours:
        raise ValueError(
            f"The first hour, {first_hour}, is after the last, {last_hour}"
        )
    return hours


def period_of(hours: range) -> clock.Period:
    """Convert a range of hour numbers to a period in epoch microseconds."""
    return hours.start * HOUR, hours.stop * HOUR


def uniform_spans(zones: DataFrame, hours: range) -> DataFrame:
    """Build a span table with the same hour range for every zone."""
    return zones.selectExpr(
        "id AS zone_id", f"{hours[0]}L AS first_hour", f"{hours[-1]}L AS last_hour"
    )


def starting_occupancy(events: DataFrame, start: datetime) -> DataFrame:
    """Return each zone's level just before ``start`` as ``zone_id, occupancy``. Lost events can make it negative."""
    prior_events = events.filter(f"ts < {clock.timestamp_literal(start)}")
    return prior_events.groupBy("zone_id").agg(
        *to_columns(f"sum({EVENT_SIGN}) AS occupancy")
    )


def hourly_metrics(
    events: DataFrame,
    zones: DataFrame,
    first_hour: datetime,
    last_hour: datetime,
    tz: str | None = None,
) -> DataFrame:
    """Compute hourly metrics from ``first_hour`` through ``last_hour`` for all zones, including those with no events.

    If ``tz`` is set, hour boundaries align with whole hours in that time zone.
    """
    grid = (
        HourGrid.of_zone(events.sparkSession, tz, first_hour, last_hour)
        if tz is not None
        else UTC_HOURS
    )
    return grid_metrics(events, zones, hours_between(first_hour, last_hour, grid), grid)


def grid_metrics(
    events: DataFrame,
    zones: DataFrame,
    hours: range,
    grid: HourGrid,
    boundary: BoundaryState | None = None,
) -> DataFrame:
    """Compute every zone's metrics for a range of hour numbers on ``grid``.

    ``events`` is either the full history, or a range of UTC hours covering ``hours`` with the rest summarized in
    ``boundary``. Events that fall outside ``hours`` at either end are merged into the boundary state.
    """
    start, end = (
        f"timestamp_micros({grid.start(f'{hour}L')})"
        for hour in (hours.start, hours.stop)
    )
    levels = events.filter(f"ts < {start}").selectExpr(
        "zone_id", f"{EVENT_SIGN} AS net"
    )
    tracks = events.filter(
        f"event = 'enter' AND ts < {start} OR event = 'exit' AND ts >= {end}"
    ).selectExpr(
        *TRACK_KEY,
        "bigint(event = 'enter') AS earlier_enters",
        "bigint(event = 'exit') AS later_exits",
    )
    if boundary is not None:
        levels = levels.unionByName(boundary.levels)
        tracks = tracks.unionByName(boundary.tracks)
    events_in_range = events.filter(f"ts >= {start} AND ts < {end}")
    return span_metrics(
        events_in_range,
        uniform_spans(zones, hours),
        BoundaryState(hours, levels, tracks),
        grid,
    )


def boundary_state_from_totals(
    totals: DataFrame, levels: DataFrame, hours: range
) -> BoundaryState:
    """Derive the boundary state for ``hours`` from running totals, without reading data from before the range.

    ``levels`` has each zone's ``level`` after all events. ``totals`` has ``enters``, ``exits`` and ``net`` per track
    and ``hour_utc`` from the range start onward. A track's row with the latest ``revision`` also holds its all-time
    enter count, ``all_enters``. Subtracting the hourly totals from the all-time values gives the state before the
    range. A track without such a row has no exit that could pair with its enters.
    """
    is_after_range = f"hour_utc >= timestamp_micros({hours.stop * HOUR}L)"
    tracks = totals.groupBy(*TRACK_KEY).agg(
        *to_columns(
            "max_by(all_enters, IF(all_enters IS NULL, NULL, revision)) - sum(enters) AS earlier_enters",
            f"sum(IF({is_after_range}, exits, 0)) AS later_exits",
        )
    )
    deltas = totals.selectExpr("zone_id", "-net AS net").union(
        levels.select("zone_id", "level")
    )
    return BoundaryState(hours, deltas, tracks)


def span_metrics(
    events: DataFrame,
    spans: DataFrame,
    boundary: BoundaryState | None = None,
    grid: HourGrid = UTC_HOURS,
) -> DataFrame:
    """Compute hourly metrics for the zones and hours in a span table.

    ``events`` is either the full history, or an hour range covering all spans with the rest summarized in ``boundary``.
    """
    deltas = occupancy_deltas(events)
    track_counts = _track_event_counts(events, grid)
    length = f"double({grid.length('hour')})"
    if boundary is not None:
        # Collapse all earlier hours into one bucket, and all later hours into another.
        hour_before = f"{boundary.hours.start - 1}L"
        hour_after = f"{boundary.hours.stop}L"
        deltas = deltas.union(
            boundary.levels.selectExpr(
                "zone_id", grid.start(hour_before), "net", "0L", "0L"
            )
        )
        unpivot_expr = f"stack(2, {hour_before}, earlier_enters, 0L, {hour_after}, 0L, later_exits) AS (hour, enters, exits)"
        track_counts = track_counts.union(
            boundary.tracks.selectExpr(*TRACK_KEY, unpivot_expr, "0D").filter(
                "enters + exits != 0"
            )
        )
    hourly_stats = _densify_hours(
        relative_hourly_stats(deltas, grid=grid).unionByName(
            _dwell_pair_sums(track_counts, length), allowMissingColumns=True
        ),
        spans,
        start="net",
        open_pairs="opened_pairs",
    )
    idle_pairs = "(open_pairs - coalesce(active_open_pairs, 0))"
    total_dwell_us = f"coalesce(pair_us, 0) + {length} * {idle_pairs}"
    return hourly_stats.selectExpr(
        f"timestamp_micros({grid.start('hour')}) AS hour_utc",
        "zone_id",
        *standard_occupancy(grid),
        f"coalesce(try_divide({total_dwell_us}, 1e6D * (coalesce(pairs, 0) + {idle_pairs})), 0D) AS avg_dwell_seconds",
        "coalesce(entries, 0) AS total_entries",
    )


def full_hour_occupancy(
    events: DataFrame, zones: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Compute each zone's level at the start and end of every hour, and its mean and peak over all 3600 seconds."""
    hours = hours_between(first_hour, last_hour)
    deltas = occupancy_deltas(
        events.filter(clock.in_periods("ts", [(clock.EARLIEST, hours.stop * HOUR)]))
    )
    return _densify_hours(
        relative_hourly_stats(deltas, hours), uniform_spans(zones, hours), start="net"
    ).selectExpr(
        HOUR_UTC,
        "zone_id",
        "start AS start_occupancy",
        *FULL_HOUR_OCCUPANCY,
        "start + coalesce(net, 0) AS end_occupancy",
    )


def occupancy_with_timeout(
    events: DataFrame, zones: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Compute hourly mean and peak occupancy as the dashboard does: an enter expires after the zone's timeout."""
    hours = hours_between(first_hour, last_hour)
    deltas = presence_changes(events, zones).selectExpr("*", "0L AS entries")
    return _densify_hours(
        relative_hourly_stats(deltas, hours), uniform_spans(zones, hours), start="net"
    ).selectExpr(HOUR_UTC, "zone_id", *FULL_HOUR_OCCUPANCY)


def paired_dwell(visits: DataFrame) -> DataFrame:
    """Per zone and hour, count the visits that overlap the hour and average their duration within it.

    Visits with the same first and last hour are pre-aggregated before being exploded into hours.
    """
    return (
        visits.groupBy(
            *to_columns(
                "zone_id",
                f"{hour_number('enter_ts')} AS first_hour",
                f"{hour_number('exit_ts')} AS last_hour",
            )
        )
        .agg(
            *to_columns(
                "count(*) AS visits",
                f"sum(double({_offset_in_hour('enter_ts')})) AS enter_offsets",
                f"sum(double({_offset_in_hour('exit_ts')})) AS exit_offsets",
            )
        )
        .selectExpr("*", "explode(sequence(first_hour, last_hour)) AS hour")
        .groupBy("zone_id", "hour")
        .agg(
            *to_columns(
                "sum(visits) AS visits",
                f"sum(IF(hour = last_hour, exit_offsets, visits * {HOUR}D) - IF(hour = first_hour, enter_offsets, 0))"
                " AS inside_us",
            )
        )
        .selectExpr(
            HOUR_UTC,
            "zone_id",
            "visits",
            "inside_us / (visits * 1e6D) AS avg_dwell_seconds",
        )
    )


def occupancy_deltas(events: DataFrame, weight: str = "1L") -> DataFrame:
    """Convert events to ``zone_id, us, net, entries, events`` deltas, weighted by ``weight``."""
    return events.filter("zone_id IS NOT NULL").selectExpr(
        "zone_id",
        "unix_micros(ts) AS us",
        f"{weight} * {EVENT_SIGN} AS net",
        f"IF(event = 'enter', {weight}, 0L) AS entries",
        f"{weight} AS events",
    )


def relative_hourly_stats(
    deltas: DataFrame, hours: range | None = None, grid: HourGrid = UTC_HOURS
) -> DataFrame:
    """Aggregate deltas per zone and hour, relative to the hour's starting level, which late events can shift.

    ``net`` is the change over the hour and ``peak`` the maximum cumulative change. ``area`` is the
    change integrated to the hour's end and ``first_offset`` the offset of the first event, both in
    microseconds. Deltas before ``hours`` are collapsed into one just before the range; later ones are dropped.
    """
    if hours is not None:
        deltas = deltas.filter(f"us < {hours.stop * HOUR}L").selectExpr(
            "zone_id",
            f"greatest(us, {hours.start * HOUR - 1}L) AS us",
            "net",
            "entries",
        )
    hour_keys = ["zone_id", "hour"]
    slice_keys = ["time_slice", *hour_keys]
    sum_exprs = ["sum(net) AS net", "sum(entries) AS entries"]
    return (
        deltas.groupBy("zone_id", "us")
        .agg(*to_columns(*sum_exprs))
        .selectExpr(
            "*",
            f"{grid.number('us')} AS hour",
            f"{grid.offset('us')} AS offset",
            f"{event_slice(deltas, 'us')} AS time_slice",
        )
        .repartition(*slice_keys)
        .selectExpr(
            "*",
            f"sum(net) {over(hash_prefixed_keys(*slice_keys), ['offset'], ROWS_THROUGH_CURRENT)} AS level",
        )
        .groupBy(*slice_keys)
        .agg(
            *to_columns(
                *sum_exprs,
                "max(level) AS peak",
                "min(offset) AS first_offset",
                f"sum(net * double({grid.length('hour')} - offset)) AS area",
            )
        )
        .selectExpr(
            "*",
            f"sum(net) {over(hour_keys, ['time_slice'], ROWS_THROUGH_CURRENT)} - net + peak AS level",
        )
        .groupBy(*hour_keys)
        .agg(
            *to_columns(
                *sum_exprs,
                "max(level) AS peak",
                "min(first_offset) AS first_offset",
                "sum(area) AS area",
            )
        )
    )


def _track_event_counts(events: DataFrame, grid: HourGrid) -> DataFrame:
    return events.filter("event IN ('enter', 'exit')").selectExpr(
        *TRACK_KEY,
        f"{grid.number('unix_micros(ts)')} AS hour",
        "bigint(event = 'enter') AS enters",
        "bigint(event = 'exit') AS exits",
        f"double({grid.offset('unix_micros(ts)')}) AS offset",
    )


def _dwell_pair_sums(track_counts: DataFrame, length: str) -> DataFrame:
    """Per zone and hour, aggregate all pairs of a track's enters before the hour's end and exits at or after its start.

    The pairs are never materialized. With E such enters and X such exits there are E * X pairs, whose
    clipped durations sum to E * (sum of exit offsets) - X * (sum of enter offsets), where an earlier
    enter has offset 0 and a later exit a full hour. A track with no events in an hour contributes a full hour
    for each pair that spans it; the caller counts those pairs with a running sum of ``opened_pairs``.
    """
    per_track_hour = (
        track_counts.filter("zone_id IS NOT NULL AND track_id IS NOT NULL")
        .groupBy(*TRACK_KEY, "hour")
        .agg(
            *to_columns(
                "sum(enters) AS enters",
                "sum(exits) AS exits",
                "sum(enters * offset) AS enter_offsets",
                "sum(exits * offset) AS exit_offsets",
            )
        )
    )
    # Window partitions stay small: a track has at most one row per hour, regardless of its event count.
    running_window = over(TRACK_KEY, ["hour"], ROWS_THROUGH_CURRENT)
    unbounded_window = over(
        TRACK_KEY, ["hour"], "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        per_track_hour.selectExpr(
            "*",
            f"CAST(sum(enters) {running_window} AS decimal(18, 0)) AS entered",
            f"sum(exits) {unbounded_window} - sum(exits) {running_window} AS later_exits",
        )
        .groupBy("zone_id", "hour")
        .agg(
            *to_columns(
                "sum(entered * (exits + later_exits)) AS pairs",
                f"sum(entered * (exit_offsets + later_exits * {length}) - (exits + later_exits) * enter_offsets)"
                " AS pair_us",
                "sum((entered - enters) * (exits + later_exits)) AS active_open_pairs",
                "sum(entered * later_exits - (entered - enters) * (exits + later_exits)) AS opened_pairs",
            )
        )
    )


def _densify_hours(
    hourly_stats: DataFrame, spans: DataFrame, **running_sums: str
) -> DataFrame:
    """Return one row per zone and hour in ``spans``, with its stats and ``running_sums`` over all earlier hours.

    ``hourly_stats`` may have several rows per zone and hour that populate different columns. They are merged
    first, so the window processes one row per zone and hour.
    """
    value_cols = [
        name for name in hourly_stats.columns if name not in ("zone_id", "hour")
    ]
    hour_spine = spans.filter("first_hour <= last_hour").selectExpr(
        "zone_id", "explode(sequence(first_hour, last_hour)) AS hour", "true AS wanted"
    )
    preceding_window = over(["zone_id"], ["hour"], ROWS_BEFORE_CURRENT)
    return (
        hourly_stats.unionByName(hour_spine, allowMissingColumns=True)
        .repartition("zone_id")
        .groupBy("zone_id", "hour")
        .agg(
            *to_columns(*(f"max({name}) AS {name}" for name in (*value_cols, "wanted")))
        )
        .selectExpr(
            "*",
            *(
                f"coalesce(sum({source_col}) {preceding_window}, 0) AS {alias}"
                for alias, source_col in running_sums.items()
            ),
        )
        .filter("wanted")
    )


def _offset_in_hour(ts: str) -> str:
    return f"pmod(unix_micros({ts}), {HOUR}L)"
