"""Incremental event aggregations whose write volume is proportional to the batch size, however late events arrive.

Most append each batch's partial sums to their table, where they are merged on read. A retraction has weight -1,
which cancels the original event's contribution.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.jobs.events import read_archived_ledger
from footfall.operators import hourly, live, minutes
from footfall.operators.alerts import CHECK_PERIOD
from footfall.operators.ordered import ROWS_BEFORE_CURRENT, over
from footfall.operators.visits import IS_TIMED_EXIT
from footfall.sources.tables import HOURLY_METRICS, ZONES, Table, partition_by_date
from footfall.sources.warehouse import get_partitions
from footfall.streaming.job import Batch, Follower
from footfall.streaming.totals import ZONE_LEVELS, apply_level_changes


def _define_additive_table(
    name: str, key: Mapping[str, str], sums: Mapping[str, str], *derived: str, **layout
) -> Table:
    """Define a table whose rows are summed by key on read. Keys whose first sum is zero are dropped."""

    def merge_partial_sums(partials_df: DataFrame) -> DataFrame:
        totals_df = partials_df.groupBy(*key).agg(
            *to_columns(*(f"sum({column}) AS {column}" for column in sums))
        )
        return totals_df.filter(f"{next(iter(sums))} != 0").selectExpr("*", *derived)

    return Table(
        name, {**key, **sums}, key=tuple(key), merge=merge_partial_sums, **layout
    )


def _aggregate_dwell_stats(counts: DataFrame) -> DataFrame:
    """Compute per-minute dwell stats from counts per dwell value, which, unlike a maximum, support retraction."""
    net_df = (
        counts.groupBy(*_MINUTE_KEY, "dwell_seconds")
        .agg(*to_columns("sum(exits) AS times"))
        .filter("times > 0")
    )
    mean_expr = "sum(times * dwell_seconds) / sum(times) AS avg_dwell_seconds"
    aggregates = to_columns(
        "sum(times) AS exits", mean_expr, "max(dwell_seconds) AS max_dwell_seconds"
    )
    return net_df.groupBy(*_MINUTE_KEY).agg(*aggregates)


def _get_latest_hourly_rows(rows: DataFrame) -> DataFrame:
    """Return the latest revision of each zone-hour, dropping those whose events were all retracted."""
    latest_df = rows.groupBy(*HOURLY_METRICS.key).agg(
        *to_columns("max_by(struct(*), revision) AS hour")
    )
    return latest_df.select("hour.*").filter("first_offset IS NOT NULL")


_MINUTE_KEY = dict(
    tenant_id="bigint", camera_id="bigint", zone_id="bigint", bucket="timestamp"
)
_DWELL_SUMS = dict(exits="bigint", dwell_total="double")
_MEAN_DWELL = "dwell_total / exits AS avg_dwell_seconds"
_OCCUPANCY_PROFILE_COLUMNS = dict(
    net="bigint", peak="bigint", first_offset="bigint", area="double"
)

MINUTE_STATS = _define_additive_table(
    "minute_stats",
    _MINUTE_KEY,
    dict(events="bigint", offset_total_us="bigint"),
    minutes.MEAN_EVENT_TIME,
    sorted_by=("bucket",),
    **partition_by_date("bucket", "bucket"),
)
MINUTE_DWELL = MINUTE_STATS.named(
    "minute_dwell",
    columns=dict(**_MINUTE_KEY, dwell_seconds="double", exits="bigint"),
    merge=_aggregate_dwell_stats,
)
TRAILING_DWELL = _define_additive_table(
    "trailing_dwell",
    dict(zone_id="bigint", tick_ts="timestamp"),
    _DWELL_SUMS,
    _MEAN_DWELL,
    sorted_by=("tick_ts",),
    **partition_by_date("tick", "tick_ts"),
)
HOURLY_OCCUPANCY = HOURLY_METRICS.named(
    "hourly_occupancy",
    columns=dict(
        hour_utc="timestamp",
        zone_id="bigint",
        avg_occupancy="double",
        max_occupancy="bigint",
        end_occupancy="bigint",
        total_entries="bigint",
        **_OCCUPANCY_PROFILE_COLUMNS,
        revision="bigint",
    ),
    merge=_get_latest_hourly_rows,
)
OCCUPANCY_CHANGES = Table(
    "hourly_occupancy_changes",
    dict(
        zone_id="bigint",
        us="bigint",
        net="bigint",
        entries="bigint",
        events="bigint",
        hour="bigint",
    ),
    partitions={"hour": "hour"},
)


class _Aggregate(Follower):
    trigger_period = timedelta(minutes=1)

    def opening_rows(self) -> DataFrame | None:
        """Return events archived before the job's first run. Later batches are archived only after it reads them."""
        return read_archived_ledger(self.warehouse)


class MinuteStats(_Aggregate):
    """Maintain the event count and mean event time per tenant, camera, zone and minute."""

    name = "minute_stats"
    outputs = (MINUTE_STATS,)

    def step(self, batch: Batch, rows: DataFrame) -> None:
        batch.write(MINUTE_STATS, minutes.minute_totals(rows, "weight"))


class TrailingDwell(_Aggregate):
    """Maintain each zone's trailing mean dwell time as a time series at 30-second intervals."""

    name = "trailing_dwell"
    outputs = (TRAILING_DWELL,)

    def step(self, batch: Batch, rows: DataFrame) -> None:
        series_df = live.dwell_series(
            live.exit_groups(rows, CHECK_PERIOD, weight="weight"), CHECK_PERIOD
        )
        sums = to_columns(*(f"sum({name}) AS {name}" for name in _DWELL_SUMS))
        batch.write(TRAILING_DWELL, series_df.groupBy(*TRAILING_DWELL.key).agg(*sums))


class MinuteDwell(_Aggregate):
    """Maintain the count, mean and maximum of dwell times per minute."""

    name = "minute_dwell"
    outputs = (MINUTE_DWELL,)

    def step(self, batch: Batch, rows: DataFrame) -> None:
        grouped = rows.filter(IS_TIMED_EXIT).groupBy(
            *to_columns(*minutes.ZONE_KEY, minutes.BUCKET, "dwell_seconds")
        )
        batch.write(MINUTE_DWELL, grouped.agg(*to_columns("sum(weight) AS exits")))


class HourlyOccupancy(_Aggregate):
    """Maintain hourly occupancy and entry counts, revising previously written hours when late events arrive.

    Only zone-hours with events in the batch are recomputed from their events. The zone's later hours keep their
    relative profile and are shifted to a new baseline, derived backwards from the zone's current occupancy. Rows
    for other zones are not rewritten.
    """

    name = "hourly_occupancy"
    outputs = (OCCUPANCY_CHANGES, HOURLY_OCCUPANCY)

    def step(self, batch: Batch, rows: DataFrame) -> None:
        deltas_df = batch.cache(
            hourly.occupancy_deltas(rows, "weight")
            .join(
                self.warehouse.read(ZONES).selectExpr("id AS zone_id"),
                "zone_id",
                "left_semi",
            )
            .selectExpr("*", f"{clock.floor_div('us', clock.HOUR)} AS hour")
        )
        hour_partitions = get_partitions(OCCUPANCY_CHANGES, deltas_df)
        if not hour_partitions:
            return
        join_keys = ["zone_id", "hour"]
        affected_df = deltas_df.selectExpr(*join_keys).distinct()
        merged_df = (
            self.warehouse.read_written(OCCUPANCY_CHANGES, hour_partitions)
            .join(affected_df, join_keys, "left_semi")
            .unionByName(deltas_df)
            .groupBy("zone_id", "us")
            .agg(
                *to_columns(
                    "sum(net) AS net",
                    "sum(entries) AS entries",
                    "sum(events) AS events",
                )
            )
        )
        recomputed_df = affected_df.join(
            hourly.relative_hourly_stats(merged_df.filter("events > 0")),
            join_keys,
            "left",
        )

        earliest_hour_us = (
            min(int(name.removeprefix("hour=")) for name in hour_partitions)
            * clock.HOUR
        )
        later_hours_df = (
            self.warehouse.read_during(
                HOURLY_OCCUPANCY, [(earliest_hour_us, clock.LATEST)]
            )
            .selectExpr(
                "*",
                f"{hourly.hour_number('hour_utc')} AS hour",
                "total_entries AS entries",
            )
            .join(
                affected_df.groupBy("zone_id").agg(
                    *to_columns("min(hour) AS first_hour")
                ),
                "zone_id",
            )
            .filter("hour > first_hour")
            .join(affected_df, join_keys, "left_anti")
        )
        levels_df = apply_level_changes(self.recall(ZONE_LEVELS), deltas_df)
        later_net = f"coalesce(sum(net) {over(['zone_id'], ['hour DESC'], ROWS_BEFORE_CURRENT)}, 0)"
        metric_exprs = (
            hourly.HOUR_UTC,
            *hourly.standard_occupancy(),
            "entries AS total_entries",
        )
        revised_df = (
            recomputed_df.unionByName(later_hours_df.select(*recomputed_df.columns))
            .join(levels_df, "zone_id")
            .selectExpr("*", f"level - {later_net} AS end_occupancy")
            .selectExpr("*", "end_occupancy - net AS start")
            .selectExpr("*", *metric_exprs, f"{batch.number}L AS revision")
        )
        batch.write(OCCUPANCY_CHANGES, deltas_df)
        batch.write(HOURLY_OCCUPANCY, revised_df)
        batch.write(ZONE_LEVELS, levels_df)
