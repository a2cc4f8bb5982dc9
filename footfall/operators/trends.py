"""Trends in the hourly table: peaks, busy and quiet hours, dwell times and week-over-week change.

Site- and tenant-level queries pre-aggregate per zone, so that the joins and large groups process a fraction of
the table. If ``tz`` is given, hours, dates and weeks are local to that time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.operators.hourly import hour_number
from footfall.operators.ordered import over, top_n_per_key
from footfall.operators.sites import SITE_KEY

HOURS_PER_WEEK = clock.WEEK // clock.HOUR


def local_slot_columns(tz: str | None = None) -> tuple[str, ...]:
    """Return SQL expressions for the ``weekday``, ``local_hour`` and ``local_minute`` at which an hourly row starts."""
    extractors = dict(
        weekday=clock.local_weekday,
        local_hour=clock.local_hour,
        local_minute=clock.local_minute,
    )
    return tuple(
        f"{extract('hour_utc', tz)} AS {name}" for name, extract in extractors.items()
    )


def peak_moments(
    hourly: DataFrame, zone_metadata: DataFrame, top_n: int = 5, tz: str | None = None
) -> DataFrame:
    """Return the ``top_n`` zone-hours by peak occupancy for each site and week."""
    order_by = ["max_occupancy DESC", "hour_utc", "zone_id"]
    zone_peaks = top_n_per_key(
        hourly.selectExpr("*", _week_start(tz)),
        ["zone_id", "week_start"],
        order_by,
        top_n,
    ).drop("position")
    zone_peaks = zone_peaks.join(zone_metadata, "zone_id")
    return top_n_per_key(
        zone_peaks, [*SITE_KEY, "week_start"], order_by, top_n
    ).selectExpr(
        *SITE_KEY,
        "week_start",
        "position",
        "zone_id",
        "zone_name",
        "hour_utc",
        "max_occupancy",
    )


def zone_slots(hourly: DataFrame, tz: str | None = None) -> DataFrame:
    """Aggregate the hourly metrics by zone, local weekday and local hour."""
    aggregations = (
        "count(*) AS zone_hours",
        "sum(avg_occupancy) AS person_hours",
        "sum(total_entries) AS entries",
    )
    slots = hourly.selectExpr(
        "zone_id", "avg_occupancy", "total_entries", *local_slot_columns(tz)
    )
    return slots.groupBy("zone_id", "weekday", "local_hour").agg(
        *to_columns(*aggregations, "min(local_minute) AS local_minute")
    )


def site_slots(
    hourly: DataFrame, zone_metadata: DataFrame, tz: str | None = None
) -> DataFrame:
    """Compute mean occupancy and total entries per site, local weekday and local hour."""
    return (
        zone_slots(hourly, tz)
        .join(zone_metadata, "zone_id")
        .groupBy(*SITE_KEY, "weekday", "local_hour")
        .agg(
            *to_columns(
                "sum(person_hours) / sum(zone_hours) AS mean_occupancy",
                "sum(zone_hours) AS zone_hours",
                "sum(entries) AS entries",
                "min(local_minute) AS local_minute",
            )
        )
    )


def busiest_slots(
    hourly: DataFrame, zone_metadata: DataFrame, top_n: int = 5, tz: str | None = None
) -> DataFrame:
    """Return each site's ``top_n`` weekday-hour slots by mean occupancy."""
    order_by = ["mean_occupancy DESC", "weekday", "local_hour"]
    return top_n_per_key(
        site_slots(hourly, zone_metadata, tz), SITE_KEY, order_by, top_n
    ).selectExpr(
        *SITE_KEY, "position", "weekday", "local_hour", "mean_occupancy", "zone_hours"
    )


def quiet_slots(
    hourly: DataFrame, zones: DataFrame, top_n: int = 5, tz: str | None = None
) -> DataFrame:
    """Return each zone's Monday-to-Friday slots with the lowest mean occupancy, excluding slots with no entries."""
    active_slots = (
        zone_slots(hourly, tz)
        .filter("weekday <= 5 AND entries > 0")
        .selectExpr("*", "person_hours / zone_hours AS mean_occupancy")
    )
    return (
        top_n_per_key(
            active_slots,
            ["zone_id"],
            ["mean_occupancy", "weekday", "local_hour"],
            top_n,
        )
        .join(zones.selectExpr("id AS zone_id"), "zone_id", "left_semi")
        .selectExpr(
            "zone_id", "position", "weekday", "local_hour", "mean_occupancy", "entries"
        )
    )


def stay_profile(
    hourly: DataFrame, zone_metadata: DataFrame, tz: str | None = None
) -> DataFrame:
    """Compute each zone's weekly mean dwell time and entries per person-hour, to identify pass-through zones."""
    return (
        hourly.groupBy(*to_columns("zone_id", _week_start(tz)))
        .agg(
            *to_columns(
                "sum(total_entries) AS entries",
                "sum(avg_occupancy) AS person_hours",
                "sum(avg_dwell_seconds * total_entries) AS dwell_seconds",
            )
        )
        .join(zone_metadata, "zone_id")
        .selectExpr(
            "zone_id",
            "week_start",
            "zone_name",
            "camera_name",
            "entries",
            "person_hours",
            "try_divide(dwell_seconds, entries) / 60 AS stay_minutes",
            "IF(person_hours > 0, entries / person_hours, NULL) AS entries_per_person_hour",
        )
    )


def daily_rollup(
    hourly: DataFrame, zone_metadata: DataFrame, tz: str | None = None
) -> DataFrame:
    """Compute daily totals at three grains: ``camera``, ``site`` and ``tenant``."""
    group_keys = ["local_date", *SITE_KEY, "camera_id"]
    aggregations = {
        "zone_hours": "sum",
        "entries": "sum",
        "person_hours": "sum",
        "peak_zone_occupancy": "max",
    }
    return (
        hourly.groupBy(
            *to_columns("zone_id", f"{clock.local_date('hour_utc', tz)} AS local_date")
        )
        .agg(
            *to_columns(
                "count(*) AS zone_hours",
                "sum(total_entries) AS entries",
                "sum(avg_occupancy) AS person_hours",
                "max(max_occupancy) AS peak_zone_occupancy",
            )
        )
        .join(zone_metadata, "zone_id")
        .groupingSets([group_keys, group_keys[:3], group_keys[:2]], *group_keys)
        .agg(
            *to_columns(
                "CASE WHEN grouping(location) = 1 THEN 'tenant' WHEN grouping(camera_id) = 1 THEN 'site'"
                " ELSE 'camera' END AS grain",
                *(
                    f"{agg_func}({name}) AS {name}"
                    for name, agg_func in aggregations.items()
                ),
            )
        )
        .selectExpr("grain", *group_keys, *aggregations)
    )


def week_over_week(hourly: DataFrame, tz: str | None = None) -> DataFrame:
    """Compare each zone's week with the previous week, using only the hours present in both.

    Hours are matched on local time, so they stay aligned across DST transitions. When a local hour occurs twice,
    the first occurrence is compared with the previous week and the second with the following week.
    """
    slot_window = over(["zone_id", f"pmod(shown_hour, {HOURS_PER_WEEK})"], ["hour_utc"])
    return (
        hourly.selectExpr(
            "*", f"{hour_number(clock.to_local_time('hour_utc', tz))} AS shown_hour"
        )
        .selectExpr(
            "*",
            f"lag(struct(shown_hour, total_entries, avg_occupancy)) {slot_window} AS before",
        )
        .filter(f"shown_hour - before.shown_hour = {HOURS_PER_WEEK}")
        .groupBy(*to_columns("zone_id", _week_start(tz)))
        .agg(
            *to_columns(
                "count(*) AS hours",
                "sum(total_entries) AS entries",
                "sum(before.total_entries) AS previous_entries",
                "avg(avg_occupancy) AS mean_occupancy",
                "avg(before.avg_occupancy) AS previous_mean_occupancy",
            )
        )
        .selectExpr(
            "*",
            "try_divide(entries - previous_entries, previous_entries) AS entries_change",
        )
    )


def site_totals(hourly: DataFrame, zone_metadata: DataFrame) -> DataFrame:
    """Compute each site's zone-hours, entries and mean occupancy, plus the zone and hour of its peak occupancy."""
    return (
        hourly.groupBy("zone_id")
        .agg(
            *to_columns(
                "count(*) AS zone_hours",
                "sum(total_entries) AS entries",
                "sum(avg_occupancy) AS person_hours",
                "min(struct(-max_occupancy AS depth, hour_utc, zone_id)) AS peak",
            )
        )
        .join(zone_metadata, "zone_id")
        .groupBy(*SITE_KEY)
        .agg(
            *to_columns(
                "sum(zone_hours) AS zone_hours",
                "sum(entries) AS entries",
                "sum(person_hours) / sum(zone_hours) AS mean_occupancy",
                "-min(peak).depth AS peak_occupancy",
                "min(peak).hour_utc AS peak_hour_utc",
                "min(peak).zone_id AS peak_zone_id",
            )
        )
    )


def detect_anomalies(
    hourly: DataFrame, min_score: float = 5.0, min_days: int = 7, tz: str | None = None
) -> DataFrame:
    """Return hours whose entries are more than ``min_score`` median absolute deviations from the median.

    The window is partitioned by zone and hour of day, so a partition has one row per day and exact medians are cheap.
    """
    window = over(["zone_id", "local_hour"])
    return (
        hourly.selectExpr(
            "zone_id",
            "hour_utc",
            "total_entries",
            f"{clock.local_hour('hour_utc', tz)} AS local_hour",
        )
        .selectExpr(
            "*",
            f"median(total_entries) {window} AS usual_entries",
            f"count(*) {window} AS days",
        )
        .filter(f"days >= {min_days}")
        .selectExpr(
            "*",
            f"greatest(median(abs(total_entries - usual_entries)) {window}, 1D) AS spread",
        )
        .selectExpr(
            "zone_id",
            "hour_utc",
            "total_entries",
            "usual_entries",
            "spread",
            "(total_entries - usual_entries) / spread AS score",
        )
        .filter(f"abs(score) > {min_score}D")
    )


def _week_start(tz: str | None) -> str:
    return f"{clock.week_start('hour_utc', tz)} AS week_start"
