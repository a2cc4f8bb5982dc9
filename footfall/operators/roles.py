"""Classification of tracks as staff or customers, so that staff movement is not counted as demand."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.operators.sites import zone_cameras


def classify_roles(
    stays: DataFrame,
    zones: DataFrame,
    min_stays: int = 12,
    shift_duration: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Assign a ``role`` per camera, track and local date, and count customer entries.

    ``stays`` are debounced visits, so flickering detections do not cause a staff classification. Customers
    visit a few zones once, whereas staff return repeatedly. A track is staff if it has at least ``min_stays``
    stays in a day, or half as many when the number of distinct hours they start in exceeds ``shift_duration``.
    """
    shift_hours = clock.to_micros(shift_duration) // clock.HOUR
    is_staff = f"stays >= {min_stays} OR (stays * 2 >= {min_stays} AND active_hours > {shift_hours})"
    return (
        stays.join(zone_cameras(zones), "zone_id")
        .groupBy(
            *to_columns(
                "camera_id", "track_id", f"{clock.local_date('enter_ts')} AS local_date"
            )
        )
        .agg(
            *to_columns(
                "min(enter_ts) AS first_ts",
                "max(exit_ts) AS last_ts",
                "sum(visits) AS entries",
                "count(*) AS stays",
                f"bit_count(bit_or(shiftleft(1, {clock.local_hour('enter_ts')}))) AS active_hours",
                "avg(inside_seconds) AS mean_stay_seconds",
            )
        )
        .selectExpr("*", f"IF({is_staff}, 'staff', 'customer') AS role")
        .selectExpr("*", "IF(role = 'customer', entries, 0) AS customer_entries")
    )


def entries_by_role(events: DataFrame, roles: DataFrame, zones: DataFrame) -> DataFrame:
    """Count entries per zone and hour, split by :func:`classify_roles`. All non-staff tracks count as customers."""
    join_keys = ["track_id", "camera_id", "local_date"]
    return (
        events.filter("event = 'enter'")
        .selectExpr(
            "zone_id", "track_id", "ts", f"{clock.local_date('ts')} AS local_date"
        )
        .join(zones.selectExpr("id AS zone_id", "camera_id"), "zone_id")
        .join(
            roles.filter("role = 'staff'").selectExpr(*join_keys, "role"),
            join_keys,
            "left",
        )
        .groupBy(
            *to_columns(f"{clock.floor_to('ts', clock.HOUR)} AS hour_utc", "zone_id")
        )
        .agg(*to_columns("count(*) AS total_entries", "count(role) AS staff_entries"))
        .selectExpr("*", "total_entries - staff_entries AS customer_entries")
    )
