"""Running totals of the event table, so that a rollup does not have to scan history before its hour range.

An hour's metrics depend on all earlier events: on the zone's occupancy level, and on the all-time enter count of each
exiting track. Levels are stored as one row per zone. Enter counts are kept per track in Spark's state store, which
only looks up the tracks in the current batch. Whenever a track has an event, its count is written under the hour of
its latest event. A rollup therefore only reads partitions from its first hour onward, regardless of history length or
track id reuse.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.operators import hourly
from footfall.operators.visits import EVENT_SIGN, TRACK_KEY
from footfall.sources.tables import Table, partition_by_date
from footfall.streaming.job import Batch, Follower

EVENT_TOTALS = Table(
    "event_totals",
    dict(
        hour_utc="timestamp",
        **dict.fromkeys(
            (*TRACK_KEY, "enters", "exits", "net", "all_enters", "revision"), "bigint"
        ),
    ),
    sorted_by=("hour_utc",),
    **partition_by_date("hour", "hour_utc"),
)
ZONE_LEVELS = Table("zone_levels", dict(zone_id="bigint", level="bigint"))

_ENTERS, _EXITS = (
    f"sum(IF(event = '{event_type}', weight, 0))" for event_type in ("enter", "exit")
)


class EventTotals(Follower):
    """Maintain zone levels and each track's hourly and all-time counts. Rollups run this job themselves."""

    name = "event_totals"
    outputs = (EVENT_TOTALS,)
    output_mode = "update"
    trigger_period = timedelta(hours=1)

    def stream(self) -> DataFrame:
        events = (
            super()
            .stream()
            .filter("zone_id IS NOT NULL")
            .select(*TRACK_KEY, "ts", "event", "weight")
        )
        running_totals = events.groupBy(*TRACK_KEY).agg(
            *to_columns("max(ts) AS ts", f"{_ENTERS} AS all_enters")
        )
        return events.unionByName(
            running_totals.selectExpr("*", "0L AS weight"), allowMissingColumns=True
        )

    def step(self, batch: Batch, batch_df: DataFrame) -> None:
        sum_exprs = (
            f"{_ENTERS} AS enters",
            f"{_EXITS} AS exits",
            f"sum(weight * {EVENT_SIGN}) AS net",
        )
        by_track_hour = batch_df.groupBy(
            *to_columns(*TRACK_KEY, f"{clock.floor_to('ts', clock.HOUR)} AS hour_utc")
        )
        totals = batch.cache(
            by_track_hour.agg(*to_columns(*sum_exprs, "max(all_enters) AS all_enters"))
        )
        batch.write(
            EVENT_TOTALS, totals.selectExpr("*", f"{batch.number}L AS revision")
        )
        batch.write(ZONE_LEVELS, apply_level_changes(self.recall(ZONE_LEVELS), totals))

    def around(self, hours: range) -> hourly.BoundaryState:
        """Return the boundary state for an hour range, summarizing all processed events outside it."""
        totals_from_start = self.warehouse.read_during(
            EVENT_TOTALS, [(hours.start * clock.HOUR, clock.LATEST)]
        )
        return hourly.boundary_state_from_totals(
            totals_from_start, self.recall(ZONE_LEVELS), hours
        )


def apply_level_changes(levels: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each zone's ``level`` after adding the ``zone_id, net`` deltas in ``changes``."""
    return (
        levels.union(changes.select("zone_id", "net"))
        .groupBy("zone_id")
        .agg(*to_columns("sum(level) AS level"))
    )
