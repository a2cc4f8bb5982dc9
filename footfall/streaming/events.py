"""Streaming jobs that ingest events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from footfall.jobs.events import store_backlog, store_detections
from footfall.operators.health import EVENT_DEDUP_KEY, deduplicate_events
from footfall.sources.tables import (
    EVENT_COLUMNS,
    QUEUE_COLUMNS,
    ZONE_EVENTS,
    Table,
    partition_by_hour,
)
from footfall.sources.warehouse import Warehouse
from footfall.streaming.job import Batch, Follower, StreamJob

CLEAN_EVENTS = Table(
    "clean_events",
    dict(id="bigint", **EVENT_COLUMNS),
    key=EVENT_DEDUP_KEY,
    **partition_by_hour("event", "ts"),
)


class DetectionIngest(StreamJob):
    """Ingest queue messages into the event table exactly once, and quarantine invalid ones.

    If ``batch_size`` is set, the input is stored in chunks of that many messages, in queue order, even if it comes from
    a single file. The chunks are written together, and each becomes visible to consumers as soon as it is published.
    """

    name = "detection_ingest"
    trigger_period = timedelta(milliseconds=200)

    def __init__(
        self,
        warehouse: Warehouse,
        consumers: Sequence[Follower] = (),
        batch_size: int | None = None,
    ):
        if batch_size is not None and batch_size < 1:
            raise ValueError("The batch size must be positive")
        super().__init__(warehouse, consumers)
        self.batch_size = batch_size

    def step(self, batch: Batch, df: DataFrame) -> None:
        queue_df = df.select(*QUEUE_COLUMNS)
        if self.batch_size is None or queue_df.count() <= self.batch_size:
            store_detections(self.warehouse, queue_df)
        else:
            store_backlog(self.warehouse, queue_df, self.batch_size)


class EventMirror(StreamJob):
    """Populate the event table from a stream of events that already have IDs, such as those of another table."""

    name = "event_mirror"
    outputs = (ZONE_EVENTS,)

    def step(self, batch: Batch, df: DataFrame) -> None:
        batch.write(
            ZONE_EVENTS,
            df.selectExpr(
                "id", *EVENT_COLUMNS, "NULL AS seq", "NULL AS late", "NULL AS weight"
            ),
        )


class EventFeed(StreamJob):
    """Pass an event stream directly to an aggregation job without storing the raw events."""

    def __init__(self, aggregate: Follower):
        super().__init__(aggregate.warehouse)
        self.name = aggregate.name
        self.outputs = aggregate.outputs
        self.aggregate = aggregate

    def step(self, batch: Batch, df: DataFrame) -> None:
        self.aggregate.step(batch, df.drop("weight").selectExpr("*", "1L AS weight"))


class EventDedup(StreamJob):
    """Deduplicate events, appending the first delivery of each to the clean event table.

    A duplicate has the same timestamp as its original, so the lookup reads only that hour's partition. This
    detects arbitrarily late duplicates without a watermark or unbounded state.
    """

    name = "event_dedup"
    outputs = (CLEAN_EVENTS,)

    def step(self, batch: Batch, df: DataFrame) -> None:
        deduplicated_df = batch.cache(
            deduplicate_events(df.selectExpr(*CLEAN_EVENTS.columns))
        )
        batch.write(
            CLEAN_EVENTS, self.warehouse.new_rows(CLEAN_EVENTS, deduplicated_df)
        )
