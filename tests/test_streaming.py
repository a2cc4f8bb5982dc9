"""Test that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import random
import threading
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall import Warehouse
from footfall.functions import clock
from footfall.jobs.events import ingest_detections
from footfall.jobs.live import replay_alerts
from footfall.operators.live import parse_snapshot_lines
from footfall.operators.minutes import minute_dwell
from footfall.plans import streams
from footfall.plans.defaults import FOOTAGE_END, NOW, QUEUE_END
from footfall.plans.live import NEWEST_SNAPSHOT_SQL
from footfall.sources import tables
from footfall.sources.files import Folder
from footfall.streaming import (
    aggregates,
    alerts,
    events,
    feeds,
    footage,
    ghosts,
    live,
    rules,
)
from tests import by_hand, made_up
from tests.compare import assert_results_equal, sort_nulls_first, rows, run_sql
from tests.made_up import (
    at,
    box,
    camera,
    config_docs,
    make_detection,
    event,
    make_dataframe,
    queue,
    zone,
)
from tests.test_statements import STATEMENTS

EVENTS_BY_ID = "FROM zone_events ORDER BY id"
EVENTS_BY_TIME = "FROM zone_events ORDER BY ts, hash(id)"
FOOTAGE = (
    "FROM (FROM tracks UNION ALL BY NAME FROM frames) ORDER BY frame_ts, hash(box_no)"
)
EVENTS_SHUFFLED = "FROM zone_events ORDER BY hash(id)"

ANY_OCCUPANCY_RULE = dict(zone_id=1, metric="occupancy", threshold=0.0)


def with_event_feed(aggregate_cls):
    return lambda warehouse: events.EventFeed(aggregate_cls(warehouse))


def with_consumer(job_cls, consumer_cls, **options):
    return lambda warehouse: job_cls(warehouse, [consumer_cls(warehouse, **options)])


ALERT_JOB = with_consumer(events.EventMirror, alerts.ThresholdAlerts, until=NOW)
EXPIRY_JOB = with_consumer(events.EventMirror, ghosts.GhostExpiries, until=NOW)
# Output is append-only, so the allowed lateness must cover the maximum delay of out-of-order events.
LATE_DATA_OPTIONS = dict(until=NOW, lateness=timedelta(days=3))
LATE_ALERT_JOB = with_consumer(
    events.EventMirror, alerts.ThresholdAlerts, **LATE_DATA_OPTIONS
)
LATE_EXPIRY_JOB = with_consumer(
    events.EventMirror, ghosts.GhostExpiries, **LATE_DATA_OPTIONS
)
FOOTAGE_ALERT_JOB = with_consumer(
    footage.ZoneTransitions, alerts.ThresholdAlerts, until=FOOTAGE_END
)

# Query name -> (job factory, SQL for the input in arrival order, output table or None to use the job's events).
CASES = {
    "stream_event_dedup": (events.EventDedup, EVENTS_BY_ID, events.CLEAN_EVENTS),
    "stream_minute_stats": (
        with_event_feed(aggregates.MinuteStats),
        EVENTS_BY_ID,
        aggregates.MINUTE_STATS,
    ),
    "stream_minute_dwell": (
        with_event_feed(aggregates.MinuteDwell),
        EVENTS_BY_ID,
        aggregates.MINUTE_DWELL,
    ),
    "stream_trailing_dwell": (
        with_event_feed(aggregates.TrailingDwell),
        EVENTS_BY_ID,
        aggregates.TRAILING_DWELL,
    ),
    "stream_hourly_occupancy": (
        with_event_feed(aggregates.HourlyOccupancy),
        EVENTS_BY_ID,
        aggregates.HOURLY_OCCUPANCY,
    ),
    "stream_live_snapshot": (
        with_consumer(events.EventMirror, live.LiveSnapshot),
        EVENTS_BY_ID,
        tables.SNAPSHOT,
    ),
    "stream_threshold_alerts": (ALERT_JOB, EVENTS_BY_TIME, tables.ALERT_LOG),
    "stream_threshold_alerts shuffled": (
        LATE_ALERT_JOB,
        EVENTS_SHUFFLED,
        tables.ALERT_LOG,
    ),
    "stream_ghost_expiries": (EXPIRY_JOB, EVENTS_BY_TIME, ghosts.GHOST_EXPIRIES),
    "stream_ghost_expiries shuffled": (
        LATE_EXPIRY_JOB,
        EVENTS_SHUFFLED,
        ghosts.GHOST_EXPIRIES,
    ),
    "stream_zone_transitions": (footage.ZoneTransitions, FOOTAGE, None),
    "stream_late_footage": (
        footage.QueuedTransitions,
        "FROM footage_queue ORDER BY seq",
        None,
    ),
    "stream_frames_to_alerts": (FOOTAGE_ALERT_JOB, FOOTAGE, tables.ALERT_LOG),
    "stream_camera_outages": (
        footage.CameraOutages,
        "FROM frames ORDER BY frame_ts",
        footage.CAMERA_OUTAGES,
    ),
}


def make_crashing_move(path_fragment: str, fail_after_move: bool):
    """Return a ``Folder.move`` stub that fails just before or after a move to a path containing ``path_fragment``."""
    original_move = Folder.move

    def crashing_move(folder, source, target, **options):
        if fail_after_move or path_fragment not in target:
            original_move(folder, source, target, **options)
        if path_fragment in target:
            raise OSError("simulated stop")

    return crashing_move


def append_events(warehouse: Warehouse, *event_rows: dict) -> None:
    warehouse.append(
        tables.ZONE_EVENTS,
        make_dataframe(warehouse.spark, tables.ZONE_EVENTS, list(event_rows)),
    )


def make_frame_messages(spark, *boxes: dict):
    """Build a DataFrame with one tracker queue message per bounding box."""
    messages = [dict(row, seq=seq, boxes=[row]) for seq, row in enumerate(boxes)]
    return make_dataframe(spark, tables.FOOTAGE_QUEUE, messages)


def read_state_store(job, columns: str = "key.*") -> list[tuple]:
    checkpoint = job.warehouse.folder.path(f"_streams/{job.name}/checkpoint")
    return rows(job.warehouse.spark.read.format("statestore").load(checkpoint), columns)


@pytest.fixture
def opened(monkeypatch) -> Counter:
    """Count the rows in the Parquet files that jobs read, keyed by table name."""
    row_counts = Counter()
    original_read = Warehouse.read_written

    def spy_read_written(warehouse, table, *args, **options):
        df = original_read(warehouse, table, *args, **options)
        files = df.inputFiles() if table.format == "parquet" else []
        row_counts[table.name] += sum(pq.read_metadata(path).num_rows for path in files)
        return df

    monkeypatch.setattr(Warehouse, "read_written", spy_read_written)
    return row_counts


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_with_random_batch_splits_and_commit_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    make_job, input_sql, output_table = CASES[name]
    input_rows = run_sql(awkward_dir, input_sql)
    boundaries = [
        0,
        *sorted(random.Random(name).sample(range(1, input_rows.num_rows), 3)),
        input_rows.num_rows,
    ]
    (input_dir := tmp_path / "inbox").mkdir()
    stream = feeds.watch_folder(
        spark, input_dir, spark.createDataFrame(input_rows).schema
    )

    def recreate_job():
        return make_job(
            Warehouse(
                spark, tmp_path / "warehouse", awkward_dir, without=[tables.ZONE_EVENTS]
            )
        )

    # Crash once before a batch commits, and once just after a batch's first output directory is published.
    crashing_moves = {
        1: make_crashing_move("_streams/", False),
        2: make_crashing_move(f"/batch={recreate_job().name}-", True),
    }
    for batch_id, (start, end) in enumerate(
        zip(boundaries, boundaries[1:], strict=False)
    ):
        pq.write_table(input_rows[start:end], input_dir / f"{batch_id}.parquet")
        if batch_id in crashing_moves:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="simulated stop"
            ):
                patch.setattr(Folder, "move", crashing_moves[batch_id])
                recreate_job().catch_up(stream)
        recreate_job().catch_up(stream)
    recreate_job().finish(stream)

    actual = (
        recreate_job().warehouse.read(output_table)
        if output_table
        else recreate_job().events()
    )
    expected = run_sql(awkward_dir, STATEMENTS[name.split()[0]])
    if output_table is tables.SNAPSHOT:
        actual = parse_snapshot_lines(actual)
    assert_results_equal(actual.select(expected.column_names), expected)


def test_ingest_splits_file_into_batches_and_recovers_without_loss_or_duplicates(
    spark, stocked, tmp_path, monkeypatch
):
    (input_dir := tmp_path / "inbox").mkdir()
    messages = [
        dict(seq=n * n, value="broken" if n % 5 == 0 else make_detection())
        for n in range(11, 0, -1)
    ]
    pq.write_table(
        made_up.arrow(tables.DETECTIONS_RAW, messages), input_dir / "backlog.parquet"
    )
    warehouse = stocked()
    stream = feeds.watch_folder(spark, input_dir, tables.DETECTIONS_RAW.schema)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated stop"
    ):
        patch.setattr(
            Folder, "move", make_crashing_move(tables.DETECTION_QUARANTINE.name, False)
        )
        events.DetectionIngest(warehouse, batch_size=4).catch_up(stream)
    for _ in range(2):
        events.DetectionIngest(warehouse, batch_size=4).catch_up(stream)
    batches = (
        spark.read.parquet(warehouse.folder.path("zone_events"))
        .groupBy("batch")
        .agg({"seq": "collect_list"})
    )
    assert [sorted(offsets) for _, offsets in rows(batches)] == [
        [1, 4, 9, 16],
        [36, 49, 64],
        [81, 121],
    ]
    assert rows(warehouse.read(tables.DETECTION_QUARANTINE), "seq") == [(25,), (100,)]


def test_lagging_camera_loses_no_data_and_late_frame_corrects_events(spark, stocked):
    warehouse = stocked(zones=[zone(1), zone(2, camera_id=2)])
    consumer_classes = (
        aggregates.MinuteStats,
        aggregates.MinuteDwell,
        aggregates.HourlyOccupancy,
        live.LiveSnapshot,
    )
    transitions = footage.QueuedTransitions(warehouse)
    batches = [
        [box(at(hours=1), 50, 50, camera_id=2)],
        [box(at(0), 50, 50), box(at(hours=2, seconds=50), 150, 50)],
        [box(at(hours=2), 150, 50)],
        [box(at(minutes=30), 150, 50)],
    ]
    for batch_id, boxes in enumerate(batches):
        transitions.process(make_frame_messages(spark, *boxes), batch_id)
        for consumer_cls in consumer_classes if batch_id else ():
            consumer_cls(warehouse).catch_up()
        if batch_id == 2:
            assert rows(
                warehouse.read(aggregates.MINUTE_DWELL), "exits", "max_dwell_seconds"
            ) == [(1, 7200.0)]
            assert rows(
                parse_snapshot_lines(warehouse.read(tables.SNAPSHOT)),
                "avg_dwell_seconds_5m",
            ) == [(7200.0,)]
    assert rows(
        warehouse.read(tables.ZONE_EVENTS), "zone_id", "event", "ts", "dwell_seconds"
    ) == [
        (1, "enter", at(0), None),
        (1, "exit", at(minutes=30), 1800.0),
        (2, "enter", at(hours=1), None),
    ]
    assert rows(transitions.recall(footage.OPEN_STAYS), "zone_id") == [(2,)]
    assert rows(warehouse.read(aggregates.MINUTE_STATS), "bucket") == [
        (at(minutes=n),) for n in (0, 30, 60)
    ]
    assert_results_equal(
        warehouse.read(aggregates.MINUTE_DWELL),
        minute_dwell(warehouse.read(tables.ZONE_EVENTS)),
    )
    hourly_rows = rows(
        warehouse.read(aggregates.HOURLY_OCCUPANCY),
        "hour_utc",
        "zone_id",
        "avg_occupancy",
    )
    assert hourly_rows == [(at(), 1, 0.5), (at(hours=1), 2, 1.0)]
    assert rows(parse_snapshot_lines(warehouse.read(tables.SNAPSHOT))) == []


def test_rows_scanned_for_late_frame_are_independent_of_lateness(
    spark, stocked, opened
):
    warehouse = stocked(zones=[zone()])
    transitions = footage.QueuedTransitions(warehouse)
    # Thirty hours of footage, with the track inside the zone for three of every four frames.
    footage_rows = [
        box(at(minutes=n), 150 if n % 4 == 3 else 50, 50) for n in range(30 * 60)
    ]
    transitions.process(make_frame_messages(spark, *footage_rows), 0)
    rows_scanned = []
    for batch_id, hour in enumerate((28, 2), 1):
        opened.clear()
        transitions.process(
            make_frame_messages(spark, box(at(30, hours=hour, minutes=20), 150, 50)),
            batch_id,
        )
        latest_batch_df = spark.read.parquet(
            warehouse.folder.path(warehouse.folder.last("zone_events/batch=*"))
        )
        assert rows(latest_batch_df, "ts", "weight", "event", "dwell_seconds") == [
            (at(30, hours=hour, minutes=20), 1, "exit", 30.0),
            (at(hours=hour, minutes=21), 1, "enter", None),
            (at(hours=hour, minutes=23), -1, "exit", 180.0),
            (at(hours=hour, minutes=23), 1, "exit", 120.0),
        ]
        rows_scanned.append(opened.total())
    assert 0 < rows_scanned[0] == rows_scanned[1] < len(footage_rows) / 10
    assert rows(
        warehouse.read(tables.ZONE_EVENTS), "count(*)", "count(DISTINCT id)"
    ) == [(904, 904)]


def test_zone_transitions_evicts_exited_tracks_and_quarantines_late_rows(
    spark, stocked, tmp_path
):
    warehouse = stocked(zones=[zone()])
    transitions = footage.ZoneTransitions(warehouse)
    single_frame_tracks = [box(at(n), 50, 50, track_id=n) for n in range(50)]
    for batch_id, boxes in enumerate(
        (single_frame_tracks, [box(at(7.5), 50, 50), box(at(50), 50, 50, track_id=49)])
    ):
        transitions.process(make_dataframe(spark, tables.TRACKS, boxes), batch_id)
    assert rows(transitions.recall(footage.OPEN_STAYS), "track_id") == [(49,)]
    # State holds one row each for the open stay, the camera's progress, and the possibly incomplete latest frame.
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("warehouse/_streams/**/part-*")
        )
        == 3
    )
    assert rows(warehouse.read(footage.LATE_FOOTAGE), "frame_ts") == [(at(7.5),)]


@pytest.mark.parametrize(
    ("aggregate", "most_rows"),
    [
        (aggregates.MinuteStats, 1),
        (aggregates.TrailingDwell, 10),
        (aggregates.HourlyOccupancy, 6),
    ],
)
def test_late_event_rewrites_only_rows_of_affected_zone(
    spark, stocked, tmp_path, aggregate, most_rows
):
    feed = with_event_feed(aggregate)(
        stocked(zones=[zone(zone_id) for zone_id in range(100)])
    )
    exit_events = [
        event("exit", at(hours=hours), zone_id=n, dwell_seconds=5.0)
        for hours in (-60, 0)
        for n in range(100)
    ]
    feed.process(make_dataframe(spark, tables.ZONE_EVENTS, exit_events), 0)
    files_before = set(tmp_path.glob("warehouse/[a-z]*/**/part-*"))
    feed.process(make_dataframe(spark, tables.ZONE_EVENTS, exit_events[:1]), 1)
    new_files = set(tmp_path.glob("warehouse/[a-z]*/**/part-*")) - files_before
    assert 0 < sum(pq.read_metadata(path).num_rows for path in new_files) <= most_rows
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("warehouse/_streams/**/part-*")
        )
        <= 100
    )


def test_streaming_ingest_tolerates_concurrent_writer(spark, stocked):
    warehouse = stocked()
    concurrent_batches = [
        make_dataframe(spark, tables.DETECTIONS_RAW, queue(make_detection()))
    ]

    class IngestWithConcurrentWrite(events.DetectionIngest):
        def step(self, batch, batch_df):
            ingest_detections(
                Warehouse(spark, warehouse.folder.root), concurrent_batches.pop()
            )
            super().step(batch, batch_df)

    IngestWithConcurrentWrite(warehouse).process(
        make_dataframe(
            spark, tables.DETECTIONS_RAW, queue(make_detection(), make_detection())
        ),
        0,
    )
    assert rows(warehouse.read(tables.ZONE_EVENTS), "seq") == [(1,), (2,)]


def test_periodic_jobs_do_not_rescan_events_or_write_when_idle(
    stocked, tmp_path, opened
):
    warehouse = stocked(
        cameras=[camera()], zones=[zone()], zone_thresholds=[ANY_OCCUPANCY_RULE]
    )
    consumers = [
        consumer_cls(warehouse)
        for consumer_cls in (live.LiveSnapshot, alerts.ThresholdAlerts)
    ]
    for seconds in (1, 65):
        append_events(warehouse, event("enter", at(seconds), seconds))
        for consumer in consumers:
            consumer.catch_up()
    files_before = set(tmp_path.rglob("part-*"))
    consumers[0].catch_up()
    consumers[1].catch_up(at(110))
    assert set(tmp_path.rglob("part-*")) == files_before
    assert opened[tables.ZONE_EVENTS.name] == 0
    assert rows(parse_snapshot_lines(warehouse.read(tables.SNAPSHOT)), "occupancy") == [
        (2,)
    ]


def test_queue_appended_to_history_matches_batch_result_over_union(spark, tiny_dir):
    queued = made_up.arrow(
        tables.ZONE_EVENTS,
        by_hand.parse_valid_detections(by_hand.table(tiny_dir, "detections_raw")),
    )
    history = run_sql(
        tiny_dir, "FROM zone_events UNION ALL BY NAME FROM queued", queued=queued
    )
    expected = run_sql(
        tiny_dir,
        f"WITH zone_events AS (FROM history) {streams.ACTIVE_HOURS_SQL}",
        history=history,
    )
    actual = streams.stream_queue_onto_history(spark, tiny_dir).toArrow()
    assert_results_equal(actual.select(expected.column_names), expected)
    counts = Counter(
        (clock.truncate_to_hour(row["ts"]), row["zone_id"], row["seq"] is None)
        for row in history.to_pylist()
    )
    for row in actual.to_pylist():
        counts_by_source = [
            counts[row["hour_utc"], row["zone_id"], is_stored]
            for is_stored in (True, False)
        ]
        assert [row["stored_events"], row["new_events"]] == counts_by_source


def test_streamed_footage_updates_snapshot_via_event_table(spark, tiny_dir):
    transitions_sql = f"SELECT *, (SELECT max(id) + 1 FROM zone_events) AS id FROM ({streams.QUEUED_TRANSITIONS_SQL})"
    history = run_sql(
        tiny_dir,
        f"FROM zone_events UNION ALL BY NAME {transitions_sql} ORDER BY ts, id",
    ).to_pylist()
    now = max(row["frame_ts"] for row in by_hand.table(tiny_dir, "footage_queue"))
    timeouts = {
        row["id"]: row["ghost_timeout_minutes"]
        for row in by_hand.table(tiny_dir, "zones")
    }
    expected = []
    for zone_id in {row["zone_id"] for row in history}:
        zone_events = [
            row | dict(age=(now - row["ts"]) / timedelta(minutes=1))
            for row in history
            if row["zone_id"] == zone_id
        ]
        latest_events = {
            row["track_id"]: row
            for row in zone_events
            if timeouts.get(zone_id) is not None
        }.values()
        occupancy = sum(
            row["event"] == "enter" and row["age"] < timeouts[zone_id]
            for row in latest_events
        )
        recent_dwells = [
            row["dwell_seconds"]
            for row in zone_events
            if row["event"] == "exit" and row["age"] < 5
        ]
        avg_dwell = (
            pytest.approx(fmean(non_null_dwells))
            if (
                non_null_dwells := [
                    value for value in recent_dwells if value is not None
                ]
            )
            else None
        )
        stored_count = sum(row["late"] is None for row in zone_events)
        expected.append(
            (
                zone_id,
                now,
                occupancy or None,
                avg_dwell,
                stored_count,
                len(zone_events) - stored_count,
            )
        )
    assert rows(
        streams.stream_footage_to_snapshot(spark, tiny_dir)
    ) == sort_nulls_first(expected)


def test_alerts_use_rules_as_of_check_time_and_retain_state_of_deleted_rules(
    spark, stocked
):
    def make_config(threshold: float | None, camera_name: str = "Door") -> dict:
        thresholds = (
            [] if threshold is None else [dict(metric="occupancy", threshold=threshold)]
        )
        return {
            "tenants": [
                dict(
                    id=1,
                    cameras=[
                        dict(
                            id=1,
                            name=camera_name,
                            zones=[dict(id=1, thresholds=thresholds)],
                        )
                    ],
                )
            ]
        }

    # One config per minute: threshold lowered, deleted, restored, a malformed document, then raised and lowered.
    configs = config_docs(
        make_config(1),
        make_config(None),
        make_config(1),
        "{",
        make_config(2, "Hall"),
        make_config(0),
    )
    warehouse = stocked(
        cameras=[camera()],
        zones=[zone()],
        zone_thresholds=[dict(zone_id=1, metric="occupancy", threshold=5.0)],
        zone_events=[event("enter", at(-60))],
    )
    detections = queue(make_detection(), make_detection(ts="2025-03-08T12:08:00Z"))
    batches = [
        (detections[:1], configs[:2]),
        (detections[1:], configs[2:4]),
        ([], configs[4:]),
    ]
    time_options = dict(since=at(), until=at(minutes=10), lateness=timedelta(minutes=3))
    for batch_id, (messages, batch_configs) in enumerate(batches):
        ingest = with_consumer(
            rules.ConfiguredIngest, rules.ChangingRuleAlerts, **time_options
        )(warehouse)
        input_dfs = make_dataframe(
            spark, tables.DETECTIONS_RAW, messages
        ), make_dataframe(spark, tables.CONFIG_DOCS, batch_configs)
        ingest.process(feeds.messages_and_documents(*input_dfs), batch_id)
        ingest.followers[0].catch_up()
    ingest.followers[0].finish()
    assert rows(
        warehouse.read(tables.ALERT_LOG),
        "check_ts",
        "state",
        "value",
        "threshold",
        "camera_name",
    ) == [
        (at(minutes=1), "triggered", 2.0, 1.0, "Door"),
        (at(minutes=5), "resolved", 2.0, 2.0, "Hall"),
        (at(minutes=6), "triggered", 2.0, 0.0, "Door"),
    ]
    assert rows(warehouse.read(tables.ALERT_OUTBOX), "check_ts") == [
        (at(minutes=1),),
        (at(minutes=6),),
    ]
    assert rows(warehouse.read(tables.REFUSED_CONFIG_DOCS), "doc_id", "reason") == [
        (4, "malformed")
    ]


def test_alerts_with_changing_rules_match_sequential_replay(spark, tiny_dir):
    alert_log = sort_nulls_first(
        by_hand.replay_alerts_with_changing_rules(tiny_dir, NOW, QUEUE_END)
    )
    assert alert_log
    expected = [(*row[:4], pytest.approx(row[4]), *row[5:]) for row in alert_log]
    assert rows(streams.stream_alerts_changing_rules(spark, tiny_dir)) == expected


def test_job_fails_to_start_when_checkpoint_is_missing(spark, stocked, tmp_path):
    stats_job = with_event_feed(aggregates.MinuteStats)(stocked())
    stats_job.process(
        make_dataframe(spark, tables.ZONE_EVENTS, [event("enter", at())]), 0
    )
    with pytest.raises(RuntimeError, match="is gone"):
        stats_job.catch_up(
            feeds.watch_folder(spark, tmp_path, tables.ZONE_EVENTS.schema)
        )


def test_separate_services_match_sequential_replay(spark, tiny_dir):
    queued = made_up.arrow(
        tables.ZONE_EVENTS,
        by_hand.parse_valid_detections(by_hand.table(tiny_dir, "detections_raw")),
    )
    assign_ids_sql = (
        "SELECT * REPLACE (seq + (SELECT max(id) FROM zone_events) AS id) FROM queued"
    )
    history = run_sql(
        tiny_dir, f"FROM zone_events UNION ALL BY NAME {assign_ids_sql}", queued=queued
    )
    expected = by_hand.replay_alerts_in_arrival_order(tiny_dir, NOW, QUEUE_END)
    snapshot = run_sql(
        tiny_dir,
        f"WITH zone_events AS (FROM history) {NEWEST_SNAPSHOT_SQL}",
        history=history,
    )
    for row in snapshot.to_pylist():
        metrics = dict(occupancy=row["occupancy"], dwell=row["avg_dwell_seconds_5m"])
        expected += [
            ("snapshot", row["zone_id"], name, row["snapshot_ts"], value)
            for name, value in metrics.items()
        ]
    expected = [
        (*row[:4], pytest.approx(row[4]))
        for row in sort_nulls_first(expected)
        if row[4] is not None
    ]
    assert {row[0] for row in expected} == {"triggered", "resolved", "snapshot"}
    assert (
        rows(streams.stream_separate_services(spark, tiny_dir, batch_size=400))
        == expected
    )


def test_alert_is_emitted_exactly_once_across_restarts_and_crashes(
    stocked, monkeypatch
):
    warehouse = stocked(
        cameras=[camera()], zones=[zone()], zone_thresholds=[ANY_OCCUPANCY_RULE]
    )
    crashing_moves = {
        1: make_crashing_move(tables.ALERT_LOG.name, True),
        2: make_crashing_move(alerts.ALERT_READINGS.name, True),
    }
    for i, minute in enumerate((0, 1, 60, 61)):
        append_events(warehouse, event("enter", at(minutes=minute), i))
        if i in crashing_moves:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="simulated stop"
            ):
                patch.setattr(Folder, "move", crashing_moves[i])
                alerts.ThresholdAlerts(warehouse).catch_up()
        alerts.ThresholdAlerts(warehouse).catch_up()
    assert rows(warehouse.read(tables.ALERT_LOG), "check_ts") == [(at(),)]
    assert rows(warehouse.read(tables.ALERT_OUTBOX), "check_ts") == [(at(),)]
    assert read_state_store(alerts.AlertStates(warehouse)) == [(1, "occupancy")]


def test_alert_job_initializes_active_alerts_from_history(stocked):
    history = [event("enter", at(-100), track_id) for track_id in (1, 2)]
    rule = ANY_OCCUPANCY_RULE | dict(threshold=1.0)
    warehouse = stocked(
        cameras=[camera()], zones=[zone()], zone_thresholds=[rule], zone_events=history
    )
    replay_alerts(warehouse, at(-1))
    append_events(warehouse, event("exit", at(45)), event("exit", at(100), 3))
    alerts.ThresholdAlerts(warehouse, since=at()).catch_up()
    assert rows(warehouse.read(tables.ALERT_LOG), "check_ts", "state") == [
        (at(60), "resolved")
    ]
    assert rows(warehouse.read(tables.ALERT_OUTBOX), "check_ts") == [(at(-90),)]


def test_expiry_job_restores_timers_evicts_ended_tracks_and_keeps_late_enters(
    stocked, monkeypatch
):
    warehouse = stocked(zones=[zone(ghost_timeout_minutes=10)])
    append_events(
        warehouse,
        event("enter", at(0), 1),
        event("exit", at(5), 1),
        event("enter", at(9), 2, id=2),
    )
    ghosts.GhostExpiries(warehouse).catch_up()
    assert read_state_store(
        ghosts.GhostExpiries(warehouse), "transform(value.groupState.events, e -> e[0])"
    ) == [([2],)]
    append_events(warehouse, event("enter", at(hours=-60), 3, id=3))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated stop"
    ):
        patch.setattr(
            Folder, "move", make_crashing_move("/batch=ghost_expiries-", True)
        )
        ghosts.GhostExpiries(warehouse).catch_up()
    ghosts.GhostExpiries(warehouse).catch_up(at(hours=1))
    expiries = rows(warehouse.read(ghosts.GHOST_EXPIRIES), "enter_id", "expired_ts")
    assert expiries == [(2, at(609)), (3, at(600, hours=-60))]
    assert read_state_store(ghosts.GhostExpiries(warehouse)) == []


def test_hanging_consumer_does_not_block_ingest(spark, stocked, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    warehouse = stocked()
    is_blocked = threading.Event()
    can_resume = threading.Event()

    class HangingSnapshot(live.LiveSnapshot):
        def step(self, batch, batch_df):
            is_blocked.set()
            can_resume.wait(120)

    ingest = events.DetectionIngest(warehouse, [HangingSnapshot(warehouse)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ingest.run,
            feeds.watch_folder(spark, input_dir, tables.DETECTIONS_RAW.schema),
        )
        try:
            assert is_blocked.wait(90)
            pq.write_table(
                made_up.arrow(tables.DETECTIONS_RAW, queue(make_detection())),
                tmp_path / "0.parquet",
            )
            (tmp_path / "0.parquet").rename(input_dir / "0.parquet")
            deadline = time.monotonic() + 90
            while time.monotonic() < deadline and not warehouse.folder.last(
                "zone_events/batch=*"
            ):
                time.sleep(0.2)
            assert rows(warehouse.read(tables.ZONE_EVENTS), "seq") == [(1,)]
        finally:
            can_resume.set()
            for query in spark.streams.active:
                query.stop()
        future.result()


def test_running_job_expires_track_without_new_events(spark, stocked, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    enter_event = event("enter", clock.instant() - timedelta(seconds=58))
    latest_event = event("exit", clock.instant(), track_id=2)
    pq.write_table(
        made_up.arrow(tables.ZONE_EVENTS, [enter_event, latest_event]),
        input_dir / "0.parquet",
    )
    warehouse = stocked(zones=[zone(ghost_timeout_minutes=1)])
    expiry_job = with_consumer(
        events.EventMirror, ghosts.GhostExpiries, patience=timedelta(0)
    )(warehouse)
    stream = feeds.watch_folder(spark, input_dir, tables.ZONE_EVENTS.schema)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(expiry_job.run, stream, timedelta(seconds=1))
        deadline = time.monotonic() + 90
        try:
            while (
                not future.done()
                and time.monotonic() < deadline
                and not warehouse.folder.last("ghost_*/*/*")
            ):
                time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()
    assert rows(warehouse.read(ghosts.GHOST_EXPIRIES), "enter_id") == [
        (enter_event["id"],)
    ]
