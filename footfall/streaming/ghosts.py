"""Detect tracks with a missing exit event, using event-time timeouts in Spark's state store."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from footfall.functions import clock
from footfall.operators.visits import with_timeout
from footfall.sources.tables import ZONES, Table, partition_by_date
from footfall.streaming.job import Batch
from footfall.streaming.timed import TimedFollower

GHOST_EXPIRIES = Table(
    "ghost_expiries",
    dict(
        enter_id="bigint",
        zone_id="bigint",
        track_id="bigint",
        enter_ts="timestamp",
        expired_ts="timestamp",
    ),
    **partition_by_date("expired", "expired_ts"),
)

# Each key Spark passes to Python costs milliseconds, so tracks from all zones are hashed into this many buckets.
GHOST_GROUPS_CONF = "spark.footfall.ghostGroups"

_EVENT_FIELDS = ("track_id", "has_track", "zone_id", "us", "id", "expired_us", "weight")
_EXPIRY_FIELDS = ("zone_id", "track_id", "enter_us", "enter_id", "expired_us")


class GhostExpiries(TimedFollower):
    """Append an expiry when a track enters a zone and has no further event within the zone's ghost timeout.

    A track stays in state while it has a pending timeout, and otherwise only until the watermark passes its last
    event. An enter event uses its zone's timeout at processing time; later changes do not affect it.
    """

    name = "ghost_expiries"
    outputs = (GHOST_EXPIRIES,)

    def stream(self) -> DataFrame:
        events_df = super().stream()
        with_timeout_df = with_timeout(events_df, self.current(ZONES)).where(
            "timeout_us > 0"
        )
        expiry_expr = (
            "IF(event = 'enter', unix_micros(ts) + timeout_us, unix_micros(ts))"
        )
        num_buckets = self.warehouse.setting(
            "ghost_groups",
            lambda: int(events_df.sparkSession.conf.get(GHOST_GROUPS_CONF, "1024")),
        )
        bucketed_df = with_timeout_df.selectExpr(
            f"pmod(xxhash64(zone_id, track_id), {num_buckets}) AS tracks",
            "coalesce(track_id, 0) AS track_id",
            "bigint(track_id IS NOT NULL) AS has_track",
            "zone_id",
            "unix_micros(ts) AS us",
            "id",
            f"{expiry_expr} AS expired_us",
            "weight",
        )
        by_bucket = (
            self._watermark(events_df)
            .unionByName(bucketed_df, allowMissingColumns=True)
            .groupBy("tracks")
        )
        return by_bucket.applyInPandasWithState(
            make_expiry_handler(self.until_us),
            ", ".join(f"{name} bigint" for name in _EXPIRY_FIELDS),
            "events array<array<bigint>>, others binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )

    def step(self, batch: Batch, df: DataFrame) -> None:
        timestamp_exprs = (
            "timestamp_micros(enter_us) AS enter_ts",
            "timestamp_micros(expired_us) AS expired_ts",
        )
        batch.write(GHOST_EXPIRIES, df.selectExpr("*", *timestamp_exprs))

    def _watermark(self, events_df: DataFrame) -> DataFrame:
        """Build an empty stream that advances the watermark. Events have no ``clock``, so none are dropped as late."""
        external_us_expr = f"{self.outside_clock_us()}L"
        if self.is_live:
            external_us_expr = (
                f"unix_micros(current_timestamp()) - {clock.to_micros(self.patience)}L"
            )
        max_ts_expr = f"least(current_timestamp(), timestamp_micros({self.until_us}L))"
        eligible_df = events_df.where(f"NOT is_history AND ts <= {max_ts_expr}")
        clock_df = eligible_df.selectExpr("ts AS clock").union(
            self.heartbeat().selectExpr(f"timestamp_micros({external_us_expr})")
        )
        delay = f"{-(-clock.to_micros(self.lateness) // 1000)} milliseconds"
        return clock_df.withWatermark("clock", delay).where(
            f"clock < timestamp_micros({clock.EARLIEST}L)"
        )


def make_expiry_handler(
    until_us: int,
) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Build the state update function, called when a key has new events or its earliest pending timeout fires.

    The state's ``events`` field lists events with a pending timeout. ``others`` holds the remaining retained events,
    initially almost a whole batch, serialized to bytes so Spark need not convert them individually. The function is
    nested so that it is pickled by value and executors do not need this library installed.
    """

    def update_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        chunks = (
            []
            if state.hasTimedOut
            else [
                np.column_stack([pdf[name] for name in _EVENT_FIELDS])
                for pdf in pdf_iter
            ]
        )
        if state.exists:
            pending_enters, stored_bytes = state.get
            chunks += [
                np.array(pending_enters, np.int64),
                np.frombuffer(zlib.decompress(stored_bytes), "<i8"),
            ]
        records = np.concatenate(
            [chunk.reshape(-1, len(_EVENT_FIELDS)) for chunk in chunks], dtype="<i8"
        )
        # Deduplicate by keeping each event's first record. A retraction sorts first, so it takes precedence.
        records = records[np.lexsort(records.T[::-1])]
        events = records[
            np.append(True, (records[1:, :-1] != records[:-1, :-1]).any(axis=1))
            & (records[:, -1] >= 0)
        ]
        track_id, has_track, zone_id, event_us, event_id, expired_us, _ = events.T

        may_expire = (event_us < expired_us) & (expired_us <= until_us)
        is_superseded = (events[1:, :3] == events[:-1, :3]).all(axis=1) & (
            event_us[1:] <= expired_us[:-1]
        )
        may_expire[:-1] &= ~is_superseded
        # Retain every event until the watermark passes it, as it may cancel the timeout of an out-of-order enter.
        retain_until_us = np.where(may_expire, expired_us, event_us)
        is_pending = retain_until_us >= state.getCurrentWatermarkMs() * 1000
        if is_pending.any():
            updated_bytes = zlib.compress(
                events[is_pending & ~may_expire].tobytes(), zlib.Z_BEST_SPEED
            )
            state.update((events[is_pending & may_expire].tolist(), updated_bytes))
            state.setTimeoutTimestamp(
                max(int(retain_until_us[is_pending].min()) // 1000, 1)
            )
        else:
            state.remove()
        if (is_expired := may_expire & ~is_pending).any():
            expired_tracks = np.where(has_track[is_expired], track_id[is_expired], None)
            expiries = np.column_stack(
                [
                    zone_id[is_expired],
                    expired_tracks,
                    event_us[is_expired],
                    event_id[is_expired],
                    expired_us[is_expired],
                ]
            )
            yield pd.DataFrame(expiries, columns=_EXPIRY_FIELDS, dtype=object)

    return update_state
