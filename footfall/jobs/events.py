"""Event table jobs: queue ingestion, hourly partitioning, time range reads and history repair."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from footfall.functions import clock, to_columns
from footfall.operators import lost_events
from footfall.operators.ordered import with_row_numbers
from footfall.session import cached
from footfall.sources.messages import parse_detections
from footfall.sources.tables import (
    ARCHIVED_EVENTS,
    CARRIED_EVENTS,
    DETECTION_QUARANTINE,
    EVENT_COLUMNS,
    REPAIRED_EVENTS,
    UNREPAIRABLE_EVENTS,
    ZONE_EVENTS,
    ZONES,
    standing,
)
from footfall.sources.warehouse import (
    EXPORT_BATCH,
    Warehouse,
    parse_name_number,
    format_numbered_name,
)

# Each event source owns fixed quarters of the id space above the existing ids, so sources need no coordination.
ID_QUARTERS_BY_SOURCE = {
    "queue": (0, 2),
    "zone_transitions": (2, 3),
    "queued_transitions": (3, 4),
}

_QUEUE_BATCH_GLOB = f"{ZONE_EVENTS.name}/batch=queue-*"

# A batch is parsed and written once, partitioned by outcome. The partitions then move to the event or quarantine table.
_ACCEPTED = "accepted"
_PARSED_TABLE = ZONE_EVENTS.named(
    "parsed",
    columns=dict(**ZONE_EVENTS.columns, value="string", reason="string"),
    partitions={"reason": "reason"},
)
_PARSED_BATCHES_TABLE = _PARSED_TABLE.named(
    "portions", partitions={"portion": "portion", **_PARSED_TABLE.partitions}
)
_NULL_TIME_PARTITION = "/".join(
    f"{level}=__HIVE_DEFAULT_PARTITION__" for level in ZONE_EVENTS.subfolders
)

_BATCH_STATS_EXPRS = (
    f"count_if(reason = '{_ACCEPTED}') AS accepted",
    f"count_if(reason != '{_ACCEPTED}') AS refused",
    "min(seq) AS first_seq",
    "max(seq) AS last_seq",
    "min(unix_micros(ts)) AS first_us",
    "max(unix_micros(ts)) AS last_us",
)

_log = logging.getLogger(__name__)


class BatchStats(NamedTuple):
    """Message counts, ``seq`` range and event time range of a batch, collected when it is written."""

    accepted: int
    refused: int
    first_seq: int | None
    last_seq: int | None
    first_us: int | None
    last_us: int | None

    @property
    def period(self) -> clock.Period:
        return (
            (self.first_us, self.last_us + 1)
            if self.accepted
            else (clock.LATEST, clock.LATEST)
        )

    def reaches_back_to(self, seq: int | None) -> bool:
        return None not in (seq, self.first_seq) and self.first_seq <= seq


def ingest_detections(warehouse: Warehouse, queue: DataFrame) -> DataFrame:
    """Store the queue's messages and return the matching rows of the event table."""
    stored_events = _read_events_in_batch_range(
        warehouse, store_detections(warehouse, queue)
    )
    return stored_events.join(queue, "seq", "left_semi").selectExpr(
        "seq", "id", *EVENT_COLUMNS
    )


def store_detections(warehouse: Warehouse, queue: DataFrame) -> BatchStats:
    """Append the valid messages to the event table as one batch, and quarantine the rest.

    No ``seq`` is stored twice. A new batch takes a single pass. It is deduplicated against the stored rows of its
    hours only if it starts at or below the ``seq`` high watermark, as happens after a restart.
    """
    folder = warehouse.folder
    last_batch = folder.last(_QUEUE_BATCH_GLOB)
    high_watermark = folder.notes(last_batch).get("highest_seq")
    with folder.staging() as staging_dir:
        parsed_path = f"{staging_dir}/all"
        input_stats = new_stats = _write_parsed(
            _parse_events(warehouse, queue), folder.path(parsed_path)
        )
        if input_stats.reaches_back_to(high_watermark):
            new_messages = _drop_stored_messages(
                warehouse,
                _PARSED_TABLE.read(warehouse.spark, folder.path(parsed_path)),
                input_stats,
            )
            new_stats = _write_parsed(
                new_messages, folder.path(parsed_path := f"{staging_dir}/new")
            )
        if new_stats.accepted or new_stats.refused:
            _commit_batch(
                warehouse,
                parsed_path,
                parse_name_number(last_batch) + 1,
                new_stats,
                high_watermark,
            )
    return input_stats


def store_backlog(warehouse: Warehouse, queue: DataFrame, batch_size: int) -> None:
    """Like :func:`store_detections`, but split into batches of ``batch_size`` messages in queue order.

    A single write stages one partition per batch, and these are committed sequentially. A larger backlog therefore
    adds tasks but no Spark jobs, and only per-batch stats are collected to the driver.
    """
    folder = warehouse.folder
    last_batch = folder.last(_QUEUE_BATCH_GLOB)
    high_watermark = folder.notes(last_batch).get("highest_seq")
    batched = with_row_numbers(queue, ["seq"], "place").selectExpr(
        "*", f"(place - 1) div {batch_size}L AS portion"
    )
    with cached(
        _parse_events(warehouse, batched, "portion")
    ) as messages, folder.staging() as staging_dir:
        input_stats = BatchStats(*messages.selectExpr(*_BATCH_STATS_EXPRS).first())
        new_messages = (
            _drop_stored_messages(warehouse, messages, input_stats)
            if input_stats.reaches_back_to(high_watermark)
            else messages
        )
        warehouse.write_to(staging_dir, {_PARSED_BATCHES_TABLE: new_messages})
        stats_rows = sorted(
            new_messages.groupBy("portion")
            .agg(*to_columns(*_BATCH_STATS_EXPRS))
            .collect()
        )
        for batch_number, (batch_index, *stats) in enumerate(
            stats_rows, parse_name_number(last_batch) + 1
        ):
            parsed_path = (
                f"{staging_dir}/{_PARSED_BATCHES_TABLE.name}/portion={batch_index}"
            )
            high_watermark = _commit_batch(
                warehouse, parsed_path, batch_number, BatchStats(*stats), high_watermark
            )


def get_available_id_range(warehouse: Warehouse, source: str) -> range:
    """Return the event id range reserved for a source, above every id in the table at the first allocation."""

    def get_max_id() -> int:
        return warehouse.read(ZONE_EVENTS).selectExpr("greatest(max(id), 0)").first()[0]

    base_id = warehouse.setting("highest_imported_id", get_max_id) + 1
    return range(
        *(
            base_id + (2**63 - base_id) // 4 * quarters
            for quarters in ID_QUARTERS_BY_SOURCE[source]
        )
    )


def _parse_events(
    warehouse: Warehouse, queue: DataFrame, *extra_columns: str
) -> DataFrame:
    """Parse messages into events. Ids are ``seq`` plus a fixed offset, so they follow queue order, not write order."""
    id_range = get_available_id_range(warehouse, "queue")
    seq_limit = len(id_range) // 2
    outcome_expr = f"coalesce(reason, IF(seq >= {-seq_limit}L AND seq < {seq_limit}L, '{_ACCEPTED}', 'bad_seq'))"
    is_accepted = f"outcome = '{_ACCEPTED}'"
    return (
        parse_detections(queue.select("seq", "value", *extra_columns))
        .selectExpr("*", f"{outcome_expr} AS outcome")
        .selectExpr(
            "seq",
            f"IF({is_accepted}, {id_range.start + seq_limit}L + seq, NULL) AS id",
            *(f"IF({is_accepted}, {name}, NULL) AS {name}" for name in EVENT_COLUMNS),
            "NULL AS late",
            "NULL AS weight",
            f"IF({is_accepted}, NULL, value) AS value",
            "outcome AS reason",
            *extra_columns,
        )
    )


def _write_parsed(messages: DataFrame, path: str) -> BatchStats:
    observation = Observation()
    _PARSED_TABLE.writer(messages, observation, *to_columns(*_BATCH_STATS_EXPRS)).save(
        path
    )
    return BatchStats(**observation.get)


def _commit_batch(
    warehouse: Warehouse,
    parsed_path: str,
    batch_number: int,
    stats: BatchStats,
    high_watermark: int | None,
) -> int:
    """Commit a staged batch and return the new ``seq`` high watermark.

    Events and stats are committed first, so if the run fails after that, the retry detects the overlap.
    """
    folder = warehouse.folder
    batch_name = format_numbered_name("queue-", batch_number)
    new_watermark = (
        stats.last_seq
        if high_watermark is None
        else max(high_watermark, stats.last_seq)
    )
    metadata = dict(highest_seq=new_watermark, **stats._asdict())
    folder.note(f"{parsed_path}/reason={_ACCEPTED}", metadata)
    folder.move(
        f"{parsed_path}/reason={_ACCEPTED}", f"{ZONE_EVENTS.name}/batch={batch_name}"
    )
    for rejected_path in folder.matching(f"{parsed_path}/reason=*"):
        reason_partition = rejected_path.removeprefix(f"{parsed_path}/")
        folder.move(
            f"{rejected_path}/{_NULL_TIME_PARTITION}",
            f"{DETECTION_QUARANTINE.name}/{reason_partition}/batch={batch_name}",
        )
    _log.info("Stored %s: %s", batch_name, metadata)
    return new_watermark


def _drop_stored_messages(
    warehouse: Warehouse, messages: DataFrame, stats: BatchStats
) -> DataFrame:
    quarantined = warehouse.read(DETECTION_QUARANTINE).filter(
        f"seq >= {stats.first_seq}L"
    )
    stored_seqs = (
        _read_events_in_batch_range(warehouse, stats)
        .select("seq")
        .union(quarantined.select("seq"))
    )
    return messages.join(stored_seqs, "seq", "left_anti")


def _read_events_in_batch_range(warehouse: Warehouse, stats: BatchStats) -> DataFrame:
    """Read the stored events in a batch's time and ``seq`` ranges, including archived ones if needed."""
    events = read_events_with_archive(warehouse, stats.period)
    return events.filter(events.seq.between(stats.first_seq, stats.last_seq))


def quarantine_detections(warehouse: Warehouse, queue: DataFrame) -> None:
    """Store only the invalid messages, partitioned by reason, so they can be fixed and resent."""
    rejected = (
        parse_detections(queue)
        .filter("reason IS NOT NULL")
        .selectExpr(*DETECTION_QUARANTINE.columns)
    )
    warehouse.append_new(DETECTION_QUARANTINE, rejected)


def partition_events_by_hour(warehouse: Warehouse) -> None:
    """Import the exported events into the event table, partitioned by UTC date and hour, unless already imported."""
    if not warehouse.folder.exists(f"{ZONE_EVENTS.name}/batch={EXPORT_BATCH}"):
        warehouse.append(
            ZONE_EVENTS, warehouse.read_exported(ZONE_EVENTS), EXPORT_BATCH
        )


def read_events(
    warehouse: Warehouse, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Read the events in ``[start, end)``, pruning the hourly partitions outside that range."""
    period = clock.to_micros(start) if start else clock.EARLIEST, (
        clock.to_micros(end) if end else clock.LATEST
    )
    return warehouse.read_during(ZONE_EVENTS, [period])


def get_archive_cutoff(warehouse: Warehouse) -> int:
    """Return the archive cutoff in epoch microseconds, or ``clock.EARLIEST`` if archiving has never run."""
    latest_version = warehouse.folder.last(f"{CARRIED_EVENTS.editions}/edition=*")
    return warehouse.folder.notes(latest_version).get("cut_off_us", clock.EARLIEST)


def read_events_with_archive(warehouse: Warehouse, period: clock.Period) -> DataFrame:
    """Read all events in a period. The archive is required and read only if the period starts before the cutoff."""
    if period[0] >= get_archive_cutoff(warehouse):
        return warehouse.read_during(ZONE_EVENTS, [period])
    warehouse.folder.require(ARCHIVED_EVENTS.name)
    # An archived event can be retracted by a row that is still in the event table.
    active, archived = (
        warehouse.read_during(table.unmerged(), [period])
        for table in (ZONE_EVENTS, ARCHIVED_EVENTS)
    )
    return standing(active.union(archived))


def read_archived_ledger(warehouse: Warehouse) -> DataFrame | None:
    """Return archived rows outside the export batch, with ``weight`` 1 or -1, or None if archiving has never run."""
    if get_archive_cutoff(warehouse) == clock.EARLIEST:
        return None
    warehouse.folder.require(ARCHIVED_EVENTS.name)
    return warehouse.read_written(
        ARCHIVED_EVENTS.unmerged(), where=f"batch != '{EXPORT_BATCH}'"
    ).fillna(1, "weight")


def read_recent_events(warehouse: Warehouse, start: datetime) -> DataFrame:
    """Read the events that live metrics need from ``start`` onward, including those carried over by archiving."""
    events = read_events(warehouse, start).select(*CARRIED_EVENTS.columns)
    if not warehouse.location(CARRIED_EVENTS):
        return events
    carried_over = warehouse.read(CARRIED_EVENTS).filter(
        f"ts >= {clock.timestamp_literal(start)}"
    )
    return events.unionByName(carried_over.join(events, "id", "left_anti"))


def repair_history(warehouse: Warehouse, now: datetime | str | None = None) -> None:
    """Write a copy of the events with missing enters and exits imputed, and record excluded events with a reason."""
    events = warehouse.read(ZONE_EVENTS).select("id", *EVENT_COLUMNS)
    with cached(
        lost_events.validate_events(events, warehouse.read(ZONES))
    ) as validated:
        repaired = lost_events.impute_missing_events(
            validated.filter("reason IS NULL"), clock.instant(now)
        )
        warehouse.replace(
            {
                REPAIRED_EVENTS: repaired,
                UNREPAIRABLE_EVENTS: validated.filter("reason IS NOT NULL"),
            }
        )


def summarize_hourly_partitions(events: DataFrame) -> DataFrame:
    """Return the event count, zone count, timestamp range and id range of each hourly partition."""
    return events.groupBy(
        *to_columns(*(f"{expr} AS {name}" for name, expr in ZONE_EVENTS.levels.items()))
    ).agg(
        *to_columns(
            "count(*) AS events",
            "count(DISTINCT zone_id) AS zones",
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
            "min(id) AS min_id",
            "max(id) AS max_id",
        )
    )
