"""Tests for archiving events while streaming consumers are lagging, stopped or failed."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from footfall.cli import main
from footfall.functions import clock
from footfall.jobs.events import read_events_with_archive
from footfall.jobs.retention import archive_events
from footfall.jobs.rollups import roll_up_hour
from footfall.sources.tables import ARCHIVED_EVENTS, HOURLY_METRICS, ZONE_EVENTS
from footfall.sources.warehouse import Warehouse
from footfall.streaming.aggregates import (
    HOURLY_OCCUPANCY,
    MINUTE_STATS,
    HourlyOccupancy,
    MinuteStats,
)
from footfall.streaming.backlog import get_pending_batches
from footfall.streaming.ghosts import GhostExpiries
from tests.compare import rows
from tests.made_up import at, event, make_dataframe, zone


@pytest.fixture
def warehouse(stocked):
    return stocked(zones=[zone()], zone_events=[event("enter", at(hours=-1), 9)])


def append_events(warehouse, batch_id: str, *events: dict) -> None:
    warehouse.append(
        ZONE_EVENTS,
        make_dataframe(warehouse.spark, ZONE_EVENTS, list(events)),
        batch_id,
    )


def test_archive_skips_batches_unread_by_stopped_consumer(warehouse, caplog):
    append_events(warehouse, "a-1", event("enter", at(), 1))
    MinuteStats(warehouse).catch_up()
    append_events(warehouse, "a-2", event("enter", at(), 2))
    archive_events(warehouse, at(days=1))
    assert rows(warehouse.read(ZONE_EVENTS), "track_id") == [(2,)]
    assert "until minute_stats has read them" in caplog.text

    MinuteStats(warehouse).catch_up()
    archive_events(warehouse, at(days=1))
    assert rows(warehouse.read(MINUTE_STATS), "sum(events)") == [(3,)]
    assert rows(warehouse.read(ARCHIVED_EVENTS), "track_id") == [(1,), (2,), (9,)]


def test_failed_batch_stays_pending_until_consumer_is_retired(
    warehouse, monkeypatch, capsys
):
    append_events(warehouse, "a-1", event("enter", at(), 1))
    MinuteStats(warehouse).catch_up()
    append_events(warehouse, "a-2", event("enter", at(), 2))
    monkeypatch.setattr(MinuteStats, "step", lambda *_: 1 / 0)
    with pytest.raises(StreamingQueryException):
        MinuteStats(warehouse).catch_up()
    assert get_pending_batches(warehouse) == {"minute_stats": ["batch=a-2"]}

    for command in (
        "backlog",
        "archive --before 2025-03-10T00:00Z --retired minute-stats",
    ):
        main([*command.split(), "--warehouse", warehouse.folder.root])
    assert "minute-stats: 1\n" in capsys.readouterr().out
    assert warehouse.read(ZONE_EVENTS).count() == 0


def test_reads_progress_from_compacted_multi_source_checkpoint(warehouse, settings):
    settings(
        {
            "spark.sql.streaming.fileSource.log.compactInterval": 2,
            "spark.sql.shuffle.partitions": 2,
        }
    )
    for batch_no in (1, 2):
        append_events(
            warehouse, f"a-{batch_no}", event("enter", at(batch_no), batch_no)
        )
        GhostExpiries(warehouse).catch_up()
    append_events(warehouse, "a-3", event("enter", at(3), 3))
    assert warehouse.folder.matching(
        "_streams/ghost_expiries/checkpoint/sources/*/*.compact"
    )
    assert get_pending_batches(warehouse) == {"ghost_expiries": ["batch=a-3"]}


def test_archived_event_can_be_retracted(warehouse):
    retracted_event = event("enter", at(), 1) | dict(id=10**9)
    append_events(warehouse, "a-1", retracted_event)
    archive_events(warehouse, at(days=1))
    append_events(warehouse, "a-2", retracted_event | dict(weight=-1))
    assert rows(
        read_events_with_archive(warehouse, (clock.EARLIEST, clock.LATEST)), "track_id"
    ) == [(9,)]
    roll_up_hour(warehouse, at())
    assert rows(warehouse.read(HOURLY_METRICS)) == [(at(), 1, 1.0, 1, 0.0, 0)]


def test_hourly_occupancy_started_after_archiving_includes_archived_events(warehouse):
    retracted_event = event("enter", at(), 5)
    append_events(
        warehouse,
        "a-1",
        event("enter", at(), 1),
        retracted_event,
        event("enter", at(hours=2), 2),
    )
    archive_events(warehouse, at(hours=1))
    append_events(warehouse, "a-2", retracted_event | dict(weight=-1))
    expected = [(at(hours=-1), 1, 1), (at(), 2, 1), (at(hours=2), 3, 1)]
    HourlyOccupancy(warehouse).catch_up()
    assert (
        rows(
            warehouse.read(HOURLY_OCCUPANCY),
            "hour_utc",
            "end_occupancy",
            "total_entries",
        )
        == expected
    )

    archive_events(warehouse, at(days=1))
    HourlyOccupancy(warehouse).catch_up()
    assert (
        rows(
            warehouse.read(HOURLY_OCCUPANCY),
            "hour_utc",
            "end_occupancy",
            "total_entries",
        )
        == expected
    )


def test_fully_archived_events_are_counted_once_after_failed_first_run(
    stocked, monkeypatch
):
    warehouse = stocked(zones=[zone()])
    append_events(
        warehouse, "a-1", event("enter", at(), 1), event("exit", at(days=1), 1)
    )
    archive_events(warehouse, at(days=2))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "publish", lambda *_: 1 / 0)
        MinuteStats(warehouse).catch_up()
    for _ in range(2):
        MinuteStats(warehouse).catch_up()
        assert rows(warehouse.read(MINUTE_STATS), "bucket", "events") == [
            (at(), 1),
            (at(days=1), 1),
        ]
