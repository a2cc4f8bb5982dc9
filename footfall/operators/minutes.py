"""Per-minute aggregates of the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.operators.visits import IS_TIMED_EXIT

ZONE_KEY = ("tenant_id", "camera_id", "zone_id")
MEAN_EVENT_TIME = "unix_seconds(bucket) + offset_total_us / (events * 1e6D) AS avg_ts"
DWELL_AGGREGATES = (
    "count(*) AS exits",
    "avg(dwell_seconds) AS avg_dwell_seconds",
    "max(dwell_seconds) AS max_dwell_seconds",
)

BUCKET = f"{clock.floor_to('ts', clock.MINUTE)} AS bucket"


def minute_totals(events: DataFrame, weight: str = "1L") -> DataFrame:
    """Count ``events`` and sum their offsets into the minute, per ``ZONE_KEY`` and minute.

    Both are integers, so totals from different batches can be summed exactly. Events are weighted by ``weight``.
    """
    return events.groupBy(*to_columns(*ZONE_KEY, BUCKET)).agg(
        *to_columns(
            f"sum({weight}) AS events",
            f"sum({weight} * pmod(unix_micros(ts), {clock.MINUTE}L)) AS offset_total_us",
        )
    )


def minute_stats(events: DataFrame) -> DataFrame:
    """Compute the mean event time ``avg_ts`` in epoch seconds and the event count, per ``ZONE_KEY`` and minute."""
    return minute_totals(events).selectExpr(
        *ZONE_KEY, "bucket", MEAN_EVENT_TIME, "events"
    )


def minute_dwell(events: DataFrame) -> DataFrame:
    """Compute the count, mean and maximum of the dwell times reported by exits, per ``ZONE_KEY`` and minute."""
    return (
        events.filter(IS_TIMED_EXIT)
        .groupBy(*to_columns(*ZONE_KEY, BUCKET))
        .agg(*to_columns(*DWELL_AGGREGATES))
    )
