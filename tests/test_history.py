"""Tests for event archival, repair of missing events, and zone version history."""

from __future__ import annotations

import pytest

from footfall import Warehouse
from footfall.jobs import rollups
from footfall.jobs.config import CONFIG_TABLES, sync_config
from footfall.jobs.events import repair_history, store_detections
from footfall.jobs.live import compute_snapshot_metrics
from footfall.jobs.retention import archive_events
from footfall.operators import live, zone_history
from footfall.plans.config import zone_config_history
from footfall.plans.defaults import NOW
from footfall.sources import tables
from footfall.sources.files import Folder
from footfall.sources.tables import (
    ARCHIVED_EVENTS,
    DETECTIONS_RAW,
    HOURLY_METRICS,
    ZONE_EVENTS,
    ZONE_HISTORY,
)
from tests import by_hand
from tests.compare import rows
from tests.made_up import (
    at,
    config_docs,
    make_detection,
    event,
    make_dataframe,
    queue,
    zone,
)


def test_interrupted_and_repeated_archival_preserves_later_metrics(
    spark, stocked, monkeypatch
):
    history = [
        event("enter", at(hours=-hours), hours, id=hours) for hours in (1, 5, 30)
    ]
    warehouse = stocked(zones=[zone(ghost_timeout_minutes=150)], zone_events=history)
    exit_message = make_detection(event="exit", track_id=30, ts="2025-03-08T12:30:00Z")
    late_messages = [
        make_detection(track_id=track_id, ts="2025-03-08T11:45:00Z")
        for track_id in (8, 9)
    ]

    def store_message(seq: int, message: str) -> None:
        store_detections(
            warehouse,
            make_dataframe(spark, DETECTIONS_RAW, queue(message, first_seq=seq)),
        )

    def fail_after_first_partition(folder, source, target, **options):
        original_move(folder, source, target, **options)
        if target.startswith(ARCHIVED_EVENTS.name):
            raise OSError("simulated stop")

    store_message(1, exit_message)
    original_move = Folder.move
    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated stop"):
        patch.setattr(Folder, "move", fail_after_first_partition)
        archive_events(warehouse, at(hours=-3))
    assert [
        warehouse.read(table).count() for table in (ARCHIVED_EVENTS, ZONE_EVENTS)
    ] == [1, 3]
    for seq, message in enumerate(late_messages, 2):
        archive_events(warehouse, at(minutes=20))
        store_message(seq, message)
    assert rows(warehouse.read(ARCHIVED_EVENTS), "track_id") == [
        (1,),
        (5,),
        (8,),
        (30,),
    ]
    assert rows(warehouse.read(ZONE_EVENTS), "track_id") == [(9,), (30,)]

    warehouse.folder.move(ARCHIVED_EVENTS.name, "offline")
    assert rows(compute_snapshot_metrics(warehouse, at(hours=1))) == [(1, 3, None)]
    rollups.roll_up_hour(warehouse, at())
    with pytest.raises(FileNotFoundError):
        rollups.roll_up_hour(warehouse, at(hours=-1))
    warehouse.folder.move("offline", ARCHIVED_EVENTS.name)
    archive_events(warehouse, at())
    store_message(2, late_messages[0])
    rollups.roll_up_hour(warehouse, at(hours=-1))
    assert rows(warehouse.read(HOURLY_METRICS)) == [
        (at(hours=-1), 1, 3.5, 5, 3600.0, 3),
        (at(), 1, 2.0, 4, 1800.0, 0),
    ]
    assert [name[-2:] for name in warehouse.folder.matching("zone_events/batch=*")] == [
        "-0",
        "00",
        "02",
    ]


def test_repair_imputes_missing_events_between_neighbours_and_reports_unrepairable_events(
    stocked,
):
    repairable = [
        event("exit", at(0), id=1, dwell_seconds=2.0000005),
        event("exit", at(10), id=2, dwell_seconds=500.0),
        event("enter", at(20), id=3),
        event("enter", at(30), id=4),
        event("enter", at(200), id=5),
        event("exit", at(0), 2, id=6, dwell_seconds=86_400.5),
    ]
    unrepairable = [
        repairable[0] | dict(id=7),
        event("ENTER", at(), id=8),
        event("exit", at(), None, id=9),
    ]
    unrepairable.append(event("exit", at(), zone_id=9, id=10))
    warehouse = stocked(
        zones=[zone(ghost_timeout_minutes=1)], zone_events=repairable + unrepairable
    )
    for now in (at(260), at(259)):
        repair_history(warehouse, now)
    repaired_df = warehouse.read(tables.REPAIRED_EVENTS)
    assert rows(repaired_df.filter("NOT added"), "id", "ts") == [
        (row["id"], row["ts"]) for row in repairable
    ]
    assert rows(repaired_df.filter("added"), "source_id", "event", "ts") == [
        (1, "enter", at(-2.000001)),
        (2, "enter", at(0)),
        (3, "exit", at(30)),
        (4, "exit", at(90)),
        (6, "enter", at(0)),
    ]
    expected_reasons = [
        (7, "repeat"),
        (8, "bad_word"),
        (9, "no_track"),
        (10, "unknown_zone"),
    ]
    assert (
        rows(warehouse.read(tables.UNREPAIRABLE_EVENTS), "id", "reason")
        == expected_reasons
    )


def test_occupancy_is_never_negative_after_repair(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path, awkward_dir)
    repair_history(warehouse, NOW)
    before_df, after_df = (
        live.occupancy_timeline(warehouse.read(table))
        for table in (ZONE_EVENTS, tables.REPAIRED_EVENTS)
    )
    assert (
        rows(before_df, "min(occupancy)") < rows(after_df, "min(occupancy)") == [(0,)]
    )


def test_zone_history_sync_is_incremental_and_idempotent(spark, stocked):
    def make_document(*zone_configs: dict) -> dict:
        return {"tenants": [dict(id=1, cameras=[dict(id=1, zones=list(zone_configs))])]}

    thresholds = [
        dict(metric="occupancy", threshold=3),
        dict(metric="dwell", threshold=-0.0),
    ]
    original = dict(id=1, name="Zone 1", metrics=["dwell"], thresholds=thresholds)
    renamed = original | dict(name=None, thresholds=[])
    documents = config_docs(
        make_document(renamed, original),
        make_document(renamed),
        "{",
        make_document(original, dict(id=2)),
        make_document(original),
    )
    stored_thresholds = [
        dict(zone_id=1, metric="dwell", threshold=0.0),
        dict(zone_id=1, metric="occupancy", threshold=3.0),
    ]
    warehouse = stocked(
        zones=[zone(vertices=None, created_at=at(-9))],
        zone_thresholds=stored_thresholds,
    )
    for batch in (documents[:3], documents[3:], documents):
        sync_config(
            warehouse,
            make_dataframe(spark, tables.CONFIG_DOCS, batch),
            [*CONFIG_TABLES, ZONE_HISTORY],
        )
    assert rows(
        warehouse.read(ZONE_HISTORY),
        "zone_id",
        "version",
        "doc_id",
        "valid_from",
        "valid_to",
        "changed",
    ) == [
        (1, 1, None, at(-9), at(minutes=2), []),
        (1, 2, 2, at(minutes=2), at(minutes=4), ["name", "thresholds"]),
        (1, 3, 4, at(minutes=4), None, ["name", "thresholds"]),
        (2, 1, 4, at(minutes=4), None, []),
    ]


def test_current_sample_zone_versions_match_applied_config(spark, data_dir):
    applied_config = by_hand.apply_config_documents(data_dir)
    fields = zone_history.VERSIONED_FIELDS
    expected = []
    for row in applied_config["zones"]:
        zone_rules = sorted(
            (
                rule
                for rule in applied_config["zone_thresholds"]
                if rule["zone_id"] == row["id"]
            ),
            key=_metric,
        )
        row["thresholds"] = [
            {name: rule.get(name) for name in ("metric", "threshold", "level")}
            for rule in zone_rules
        ]
        expected.append((row["id"], *(row[name] for name in fields)))
    assert rows(
        zone_config_history(spark, data_dir).filter("valid_to IS NULL"),
        "zone_id",
        *fields,
    ) == sorted(expected)


def _metric(rule: dict) -> str:
    return rule["metric"]
