"""Update the hourly metrics table for one hour, a range of hours, or the hours affected by a queue backlog."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.functions.hours import DEFAULT_TIME_ZONE, HourGrid
from footfall.jobs.config import read_zone_locations
from footfall.jobs.events import read_events_with_archive, ingest_detections
from footfall.operators import business_days, hourly, reports, trends
from footfall.session import cached, materialize, materialize_and_reset_stats
from footfall.sources.tables import (
    BUSINESS_DAYS,
    HOURLY_METRICS,
    LOCAL_HOURLY_METRICS,
    ZONES,
)
from footfall.sources.warehouse import Warehouse
from footfall.streaming.totals import EventTotals


def roll_up_hour(warehouse: Warehouse, time: datetime | str | None = None) -> None:
    """Upsert every zone's metrics for the hour containing ``time``, by default the previous hour."""
    hour = clock.truncate_to_hour(time or clock.instant() - timedelta(hours=1))
    backfill(warehouse, hour, hour)


def backfill(
    warehouse: Warehouse, first_hour: datetime | str, last_hour: datetime | str
) -> None:
    """Upsert every zone's metrics from ``first_hour`` through ``last_hour``, leaving other rows unchanged."""
    hours = hourly.hours_between(
        clock.truncate_to_hour(first_hour), clock.truncate_to_hour(last_hour)
    )
    warehouse.upsert(
        HOURLY_METRICS,
        compute_hourly_metrics(
            warehouse, hourly.uniform_spans(warehouse.read(ZONES), hours), hours
        ),
    )


def compute_hourly_metrics(
    warehouse: Warehouse, spans: DataFrame, hours: range
) -> DataFrame:
    """Compute hourly metrics for spans within ``hours`` from those hours' events and the running totals from then on.

    The totals are first updated with the events added or retracted since the last run, regardless of their age. Only
    the first run on a warehouse scans its full history.
    """
    events, boundary_state = _read_events_with_context(warehouse, hours)
    return hourly.span_metrics(events, spans, boundary_state)


def read_hourly_metrics(
    warehouse: Warehouse, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Read the stored metrics of existing zones from ``first_hour`` through ``last_hour``."""
    return (
        warehouse.read_during(
            HOURLY_METRICS,
            [(clock.to_micros(first_hour), clock.to_micros(last_hour) + 1)],
        )
        .join(warehouse.read(ZONES).selectExpr("id AS zone_id"), "zone_id", "left_semi")
        .selectExpr(*HOURLY_METRICS.columns)
    )


def catch_up(
    warehouse: Warehouse, queue: DataFrame, last_hour: datetime | str
) -> DataFrame:
    """Ingest a queue backlog, then recompute each zone's metrics from its earliest message through ``last_hour``.

    Events are stored first, so if the job fails after that, a retry finds them and continues with the rollup.
    Return the refreshed rows, with a ``replaced`` flag marking those that overwrote an existing row.
    """
    last_hour_number = clock.to_micros(clock.truncate_to_hour(last_hour)) // clock.HOUR
    spans = materialize_and_reset_stats(
        ingest_detections(warehouse, queue)
        .groupBy("zone_id")
        .agg(
            *to_columns(
                f"{hourly.hour_number('min(ts)')} AS first_hour",
                f"{last_hour_number}L AS last_hour",
            )
        )
        .join(warehouse.read(ZONES).selectExpr("id AS zone_id"), "zone_id", "left_semi")
    )
    hours = range(
        spans.selectExpr(f"least(min(first_hour), {last_hour_number}L)").first()[0],
        last_hour_number + 1,
    )
    existing_keys = warehouse.read_during(
        HOURLY_METRICS, [hourly.period_of(hours)]
    ).selectExpr(*HOURLY_METRICS.key, "1 AS held")
    joined = compute_hourly_metrics(warehouse, spans, hours).join(
        existing_keys, list(HOURLY_METRICS.key), "left"
    )
    refreshed = materialize(
        joined.selectExpr(*HOURLY_METRICS.columns, "held IS NOT NULL AS replaced")
    )
    warehouse.upsert(HOURLY_METRICS, refreshed)
    return refreshed


def compute_week_to_date(
    warehouse: Warehouse, monday: date, recompute_from: datetime, last_hour: datetime
) -> DataFrame:
    """Compute week-to-date totals per site, using stored rollups before ``recompute_from`` and events from then on."""
    hours = hourly.hours_between(recompute_from, last_hour)
    recomputed = compute_hourly_metrics(
        warehouse, hourly.uniform_spans(warehouse.read(ZONES), hours), hours
    )
    stored_period = (
        clock.to_micros(clock.local_midnight(monday)),
        hours.start * clock.HOUR,
    )
    stored = warehouse.read_during(HOURLY_METRICS, [stored_period])
    week_metrics = reports.filter_by_local_dates(
        stored.unionByName(materialize_and_reset_stats(recomputed)),
        monday,
        monday + timedelta(weeks=1),
    )
    return trends.site_totals(week_metrics, read_zone_locations(warehouse))


def roll_up_business_days(
    warehouse: Warehouse,
    start: datetime | str,
    end: datetime | str,
    time_zone: str = DEFAULT_TIME_ZONE,
) -> None:
    """Upsert metrics for the local hours that overlap ``[start, end)``, and recompute their daily rollups.

    Each day aggregates all its stored hours, so it can be rolled up over multiple runs. Rows for other time zones are
    preserved. An unknown time zone raises ``ValueError`` before anything is written.
    """
    local_metrics = compute_local_hourly_metrics(
        warehouse, clock.instant(start), clock.instant(end), time_zone
    )
    if partitions := warehouse.upsert(LOCAL_HOURLY_METRICS, local_metrics):
        daily_metrics = business_days.business_days(
            warehouse.read(LOCAL_HOURLY_METRICS, partitions), time_zone
        )
        warehouse.overwrite(BUSINESS_DAYS, daily_metrics)


def compute_local_hourly_metrics(
    warehouse: Warehouse, start: datetime, end: datetime, time_zone: str
) -> DataFrame:
    """Compute metrics for the local hours that overlap ``[start, end)``, without scanning older history.

    Local hours may not align with the running totals' UTC hours, so up to one extra hour of events is read at each end.
    """
    end_inclusive = end - timedelta.resolution
    grid = HourGrid.of_zone(warehouse.spark, time_zone, start, end_inclusive)
    hours = hourly.hours_between(start, end_inclusive, grid)
    events, boundary_state = _read_events_with_context(warehouse, grid.utc_hours(hours))
    metrics = hourly.grid_metrics(
        events, warehouse.read(ZONES), hours, grid, boundary_state
    )
    return business_days.with_local_starts(metrics, time_zone)


def _read_events_with_context(
    warehouse: Warehouse, hours: range
) -> tuple[DataFrame, hourly.BoundaryState]:
    totals = EventTotals(warehouse)
    totals.catch_up()
    return read_events_with_archive(warehouse, hourly.period_of(hours)), totals.around(
        hours
    )
