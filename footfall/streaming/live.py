"""Event consumer that publishes the live dashboard snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions import clock
from footfall.jobs.events import read_recent_events
from footfall.operators import live
from footfall.sources.tables import CARRIED_EVENTS, SNAPSHOT, ZONES, Table
from footfall.streaming.job import Batch, Follower

# Number of recent table versions a running job retains, since readers may still be using them.
RETAINED_VERSIONS = 30

SHOWN_EVENTS = Table("shown_events", CARRIED_EVENTS.columns)


class LiveSnapshot(Follower):
    """Publish the dashboard JSON every two seconds, or whenever a catch-up run finds changes.

    Unless the job runs live or is given a time, the snapshot uses the latest event time. The state holds the enter
    events of current occupants and the last five minutes of events, so a typical batch reads no stored events. The
    table's last few hours are reread only for an enter older than that window, a retraction, or an increased timeout.
    """

    name = "live_snapshot"
    trigger_period = live.SNAPSHOT_PERIOD
    is_timed = True

    def step(self, batch: Batch, df: DataFrame) -> None:
        prev_snapshot_us = batch.notes.get("now_us", clock.EARLIEST)
        prev_lookback_us = batch.notes.get("reach_us", clock.LATEST)
        reload_condition = f"weight < 0 OR event = 'enter' AND us <= {prev_snapshot_us - clock.to_micros(live.DWELL_WINDOW)}L"
        event_count, latest_us, reload_event_count = (
            df.selectExpr("*", "unix_micros(ts) AS us")
            .filter(f"us > {prev_snapshot_us - prev_lookback_us}L")
            .selectExpr(
                "count(*)",
                f"coalesce(max(us), {prev_snapshot_us}L)",
                f"count_if({reload_condition})",
            )
            .first()
        )
        now_us = max(
            prev_snapshot_us,
            clock.to_micros(job_time) if (job_time := self.now()) else latest_us,
        )
        if not event_count and now_us == prev_snapshot_us:
            return

        now = clock.from_micros(now_us)
        zones_df = self.warehouse.read(ZONES)
        lookback = max(live.longest_timeout(zones_df), live.DWELL_WINDOW)
        if reload_event_count or clock.to_micros(lookback) > prev_lookback_us:
            events_df = read_recent_events(self.warehouse, clock.before(now, lookback))
        else:
            events_df = self.recall(SHOWN_EVENTS).union(
                df.select(*SHOWN_EVENTS.columns)
            )
        state_df = batch.cache(
            live.compact_snapshot_state(events_df, lookback, now).filter(
                "is_recent OR event = 'enter'"
            )
        )
        self.warehouse.replace(
            {
                SNAPSHOT: live.serialize_snapshot(
                    live.snapshot_from_events(state_df, zones_df, now), now
                )
            },
            RETAINED_VERSIONS,
        )
        batch.write(SHOWN_EVENTS, state_df)
        batch.notes.update(now_us=now_us, reach_us=clock.to_micros(lookback))
