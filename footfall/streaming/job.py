"""Base classes for streaming jobs.

Each job is one streaming query with its own checkpoint, so Spark manages its offsets, triggers and keyed state. A
:class:`StreamJob` reads a caller-provided stream. An :class:`Follower` reads the event table's directory as a file
source, so it starts, stops and lags independently and never blocks the producer.

A job applies the batch operators to each micro-batch, so camera skew is handled as in any other join or window. Output
and state are written to one directory per batch ID, which is reused if Spark retries the batch.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import datetime, timedelta
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import clock
from footfall.session import cached, run_concurrently
from footfall.sources.tables import ZONE_EVENTS, Table
from footfall.sources.warehouse import (
    EXPORT_BATCH,
    Warehouse,
    parse_name_number,
    format_numbered_name,
)
from footfall.streaming.restarts import Service, supervise_services

# Empty marker directory, created in a job's directory when it starts consuming the event table.
CONSUMER_MARKER = "follows_events"

# ID of the batch that runs before Spark's first micro-batch.
_BOOTSTRAP_BATCH_ID = -1


def get_job_dir(name: str) -> str:
    """Return the directory where a job stores its progress."""
    return f"_streams/{name}"


def get_checkpoint_dir(name: str) -> str:
    """Return a job's Spark checkpoint directory."""
    return f"{get_job_dir(name)}/checkpoint"


class StalePlanError(Exception):
    """Raised to restart a query whose plan references an outdated table version."""


class Batch(ExitStack):
    """The pending writes of one micro-batch. A batch that writes anything must also write all state needed later."""

    def __init__(self, batch_id: int, metadata: dict):
        super().__init__()
        self.number, self.notes = batch_id, metadata
        self.tables: dict[Table, DataFrame] = {}

    def write(self, table: Table, df: DataFrame) -> None:
        """Register rows to append to an output table or, for any other table, to save as state for the next batch."""
        self.tables[table] = df

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame shared by several writes until the batch ends."""
        return self.enter_context(cached(df))


class _Job(ABC):
    name: str
    outputs: tuple[Table, ...] = ()
    output_mode: ClassVar[str] = "append"
    trigger_period: timedelta = timedelta(seconds=2)
    # Whether the job depends on elapsed time and must run a batch even when there is no new input.
    is_timed: ClassVar[bool] = False

    def __init__(self, warehouse: Warehouse, consumers: Sequence[Follower] = ()):
        self.warehouse = warehouse
        self.followers = consumers
        self.is_live = self.has_ended = self._is_outdated = False
        self._planned_with: dict[Table, str | None] = {}

    @abstractmethod
    def step(self, batch: Batch, df: DataFrame) -> None:
        """Register the writes for one micro-batch. Any writes performed directly must be idempotent."""

    def opening_rows(self) -> DataFrame | None:
        """Return bootstrap rows that a new job must process first because its stream will never deliver them."""
        return None

    def recall(self, table: Table) -> DataFrame:
        """Read a state table saved by the previous batch."""
        spark = self.warehouse.spark
        last_dir = self._last_batch()
        return (
            table.read(spark, self.warehouse.folder.path(f"{last_dir}/{table.name}"))
            if last_dir
            else table.empty(spark)
        )

    def current(self, table: Table) -> DataFrame:
        """Read a versioned table for a stream-static join, where Spark lists its files only once.

        A running job detects a new version before its next batch and restarts to run that batch against it.
        """
        self._planned_with[table], self._is_outdated = (
            self.warehouse.location(table),
            False,
        )
        return self.warehouse.read(table)

    def reached(self) -> datetime | None:
        """Return the input's event-time progress, if consumers cannot infer it from the emitted events alone."""
        return None

    def process(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless it is already committed, then publish any of its unpublished output."""
        folder = self.warehouse.folder
        last_dir = self._last_batch()
        if batch_id < parse_name_number(last_dir):
            raise RuntimeError(
                f"The checkpoint of {self.name} is behind what the job has written"
            )
        batch_dir = format_numbered_name(f"{self._home}/batch=", batch_id)
        if batch_dir == last_dir:
            # Spark requires a retried batch to run through its stateful operators again.
            df.write.format("noop").mode("append").save()
        else:
            self._require_current_plan()
            with Batch(batch_id, folder.notes(last_dir)) as batch:
                self.step(batch, df)
                if not batch.tables:
                    return
                with folder.staging() as staging_dir:
                    self.warehouse.write_to(staging_dir, batch.tables, **batch.notes)
                    folder.move(staging_dir, batch_dir, disposable=True)
            folder.discard(last_dir)
        for table in self.outputs:
            self.warehouse.publish(
                table, batch_dir, format_numbered_name(f"{self.name}-", batch_id)
            )

    def heartbeat(self) -> DataFrame:
        """Return a stream that emits one row per trigger."""
        return self.warehouse.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )

    @property
    def _home(self) -> str:
        return get_job_dir(self.name)

    def _last_batch(self) -> str | None:
        return self.warehouse.folder.last(f"{self._home}/batch=*")

    def _require_current_plan(self) -> None:
        if self.is_live and any(
            self.warehouse.location(table) != path
            for table, path in self._planned_with.items()
        ):
            self._is_outdated = True
            raise StalePlanError(self.name)

    def _query(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        folder = self.warehouse.folder
        checkpoint_dir = get_checkpoint_dir(self.name)
        if not folder.exists(checkpoint_dir):
            if parse_name_number(self._last_batch()) > _BOOTSTRAP_BATCH_ID:
                raise RuntimeError(
                    f"{folder.path(checkpoint_dir)} is gone, so new batches would pass for finished ones"
                )
            if (bootstrap_df := self.opening_rows()) is not None:
                self.process(bootstrap_df, _BOOTSTRAP_BATCH_ID)
        if self.is_timed:
            stream_df = stream_df.unionByName(
                self.heartbeat().filter("value < 0").select(), allowMissingColumns=True
            )
        writer = (
            stream_df.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=folder.path(checkpoint_dir))

    def _catch_up(self, stream_df: DataFrame) -> None:
        self._query(stream_df, availableNow=True).awaitTermination()
        run_concurrently(
            self.warehouse.spark,
            [partial(job.catch_up, self.reached()) for job in self.followers],
        )

    def _finish(self, stream_df: DataFrame) -> None:
        if self.is_timed:
            self.has_ended = True
            self._catch_up(stream_df)
        run_concurrently(self.warehouse.spark, [job.finish for job in self.followers])

    def _services(
        self,
        stream_factory: Callable[[], DataFrame],
        interval: timedelta | None,
        retries: int,
    ) -> list[Service]:
        self.is_live = True
        processing_time = (
            f"{clock.to_micros(interval or self.trigger_period) // 1000} milliseconds"
        )
        start_query = partial(self._query, processingTime=processing_time)
        job_service = Service(
            self.name,
            lambda: start_query(stream_factory()),
            lambda: self._is_outdated,
            retries,
        )
        return [
            job_service,
            *(
                service
                for job in self.followers
                for service in job._services(job.stream, None, retries)
            ),
        ]


class StreamJob(_Job):
    """A job that processes a caller-provided stream and resumes from its checkpoint in the same warehouse.

    Its downstream consumers (``followers``) run as separate queries that start and stop with it.
    """

    def run(
        self, stream_df: DataFrame, interval: timedelta | None = None, retries: int = 0
    ) -> None:
        """Run at the given trigger interval, or the job's default, until a query is stopped or exhausts its retries.

        A failed query is restarted independently, up to ``retries`` consecutive times.
        """
        supervise_services(self._services(lambda: stream_df, interval, retries))

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input, including a partial final batch, then catch up the consumers and stop."""
        self._catch_up(stream_df)

    def finish(self, stream_df: DataFrame) -> None:
        """Signal end of input. Call this after catching up."""
        self._finish(stream_df)


class Follower(_Job):
    """Incrementally updates tables from the event table, reading the full history first and then each new row once."""

    # Caller-provided current time, for when the caller knows the input's progress better than the events show.
    told_time: datetime | None = None

    def stream(self) -> DataFrame:
        """Stream events with ``weight`` 1, or -1 for retractions, and an ``is_history`` flag for exported events."""
        self.warehouse.folder.make(f"{self._home}/{CONSUMER_MARKER}")
        reader = self.warehouse.spark.readStream.schema(ZONE_EVENTS.schema).option(
            "recursiveFileLookup", "true"
        )
        source_df = reader.parquet(self.warehouse.folder.make(ZONE_EVENTS.name))
        is_export_copy = f"contains(_metadata.file_path, '/batch={EXPORT_BATCH}/')"
        events_df = source_df.filter(f"NOT {is_export_copy}").selectExpr(
            "*", "false AS is_history"
        )
        if export_path := self.warehouse.export_path(ZONE_EVENTS):
            # Use a glob pattern so the path can refer to either a single file or a directory.
            events_df = events_df.union(
                reader.parquet(f"{export_path[:-1]}[{export_path[-1]}]").selectExpr(
                    "*", "true"
                )
            )
        return events_df.fillna(1, "weight")

    def now(self) -> datetime | None:
        """Return the wall-clock time when running live, otherwise the caller-provided time, if any."""
        return clock.instant() if self.is_live else self.told_time

    def run(self, interval: timedelta | None = None, retries: int = 0) -> None:
        """Run like :meth:`StreamJob.run`, using wall-clock time."""
        supervise_services(self._services(self.stream, interval, retries))

    def catch_up(self, now: datetime | None = None) -> None:
        """Process all new rows in the event table, then stop."""
        self.told_time = now
        self._catch_up(self.stream())

    def finish(self) -> None:
        """Signal end of input after catching up. Only jobs that wait for further events need to override this."""
