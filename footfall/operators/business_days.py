"""Hourly and business-day metrics in a named time zone, accounting for DST and other offset transitions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns, hours
from footfall.operators.hourly import hourly_metrics


def local_hourly_metrics(
    events: DataFrame, zones: DataFrame, start: datetime, end: datetime, time_zone: str
) -> DataFrame:
    """Return metrics for the local hours that overlap ``[start, end)``, with their UTC and local start times.

    An hour skipped by a clock change has no row, and a repeated hour has two rows with the same ``hour_local``.
    """
    return with_local_starts(
        hourly_metrics(events, zones, start, end - timedelta.resolution, time_zone),
        time_zone,
    )


def with_local_starts(hourly: DataFrame, time_zone: str) -> DataFrame:
    """Prepend ``time_zone`` and the ``local_date`` and ``hour_local`` at which each hourly row starts."""
    local_ts = clock.to_local_time("hour_utc", time_zone)
    return hourly.selectExpr(
        f"'{time_zone}' AS time_zone",
        f"{clock.utc_date(local_ts)} AS local_date",
        f"TIMESTAMP_NTZ '1970-01-01' + unix_seconds({local_ts}) * INTERVAL 1 SECOND AS hour_local",
        "*",
    )


def business_days(hourly: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate :func:`local_hourly_metrics` by zone and local date, with the peak occupancy hour (earliest on ties)."""
    return (
        hourly.groupBy("time_zone", "zone_id", "local_date")
        .agg(
            *to_columns(
                "count(*) AS hours",
                "sum(total_entries) AS entries",
                "avg(avg_occupancy) AS mean_occupancy",
                "min(struct(-max_occupancy AS lack, hour_utc, avg_dwell_seconds)) AS peak",
            )
        )
        .selectExpr(
            "time_zone",
            "zone_id",
            "local_date",
            f"{hours.day_start('local_date', time_zone)} AS day_start",
            f"{hours.day_start('local_date + 1', time_zone)} AS day_end",
            "hours",
            "entries",
            "mean_occupancy",
            "-peak.lack AS peak_occupancy",
            "peak.avg_dwell_seconds AS peak_dwell_seconds",
            f"{hours.format_local_time('peak.hour_utc', time_zone)} AS peak_hour_local",
        )
    )
