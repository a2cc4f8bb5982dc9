"""End-to-end tests for the CLI commands, from config sync to the weekly report."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from footfall import Warehouse
from footfall.cli import main
from footfall.sources import tables
from footfall.streaming.aggregates import MINUTE_STATS
from tests import made_up
from tests.compare import assert_results_equal, rows
from tests.made_up import (
    SQUARE,
    at,
    box,
    camera,
    make_detection,
    event,
    frame,
    queue,
    zone,
)


def test_pipeline_runs_from_config_sync_to_report(spark, tmp_path, capsys):
    till = dict(
        id=1,
        name="Till",
        metrics=["dwell"],
        polygon=SQUARE,
        thresholds=[dict(metric="dwell", threshold=60)],
    )
    (tmp_path / "site.json").write_text(
        json.dumps({"tenants": [{"id": 1, "cameras": [{"id": 1, "zones": [till]}]}]})
    )
    export_dir = made_up.export(
        tmp_path / "export", tracks=[box(at(), 50, 50)], frames=[frame(at(minutes=30))]
    )
    for command in (
        f"sync-config --files {tmp_path}/site.json --export {export_dir}",
        "transitions --camera 1",
        "ingest --transitions-after-seq 0",
        "snapshot --now 2025-03-08T12:31:00Z",
        "replay-alerts --until 2025-03-08T13:00:00Z --period 60",
        "rollup --hour 2025-03-08T07:10",
        "backfill --first-hour 2025-03-08T06:00 --last-hour 2025-03-08T08:00",
        "report --today 2025-03-09",
        "business-days --start 2025-03-08T06:00 --end 2025-03-08T09:00 --time-zone Asia/Kolkata",
        "repair-events",
        "archive --before 2025-03-09T00:00Z",
        "print-report --monday 2025-03-03",
    ):
        main([*command.split(), "--warehouse", str(tmp_path / "warehouse")])

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert rows(warehouse.read(tables.SNAPSHOT), "zone", "avg_dwell_seconds_5m") == [
        (None, None),
        ("1", 1800.0),
    ]
    assert rows(warehouse.read(tables.ALERT_OUTBOX), "subject") == [
        ("⚠️ Alerta de Permanencia: 30m 0s en Till",)
    ]
    assert rows(warehouse.read(tables.BUSINESS_DAYS), "hours", "entries") == [(4, 1)]
    row_counts = {
        tables.ZONE_HISTORY: 1,
        tables.REPAIRED_EVENTS: 2,
        tables.ARCHIVED_EVENTS: 2,
        tables.ZONE_EVENTS: 0,
    }
    assert [warehouse.read(table).count() for table in row_counts] == list(
        row_counts.values()
    )
    assert (
        "**\n- Saturday, 07:00: Ocupación Promedio: 0.5, Ocupación Máxima: 1"
        in capsys.readouterr().out
    )


def test_commands_populate_tables_from_sample_queues(spark, tiny_dir, tmp_path):
    for command in (
        f"decode-frames --queue {tiny_dir}/frames_raw.parquet --export {tiny_dir}",
        f"track --frames {tiny_dir}/frames.parquet --boxes {tiny_dir}/tracks.parquet",
        "annotate",
        "reprocess",
        "lay-out",
        f"catch-up --queue {tiny_dir}/detections_raw.parquet --last-hour 2025-03-10T04:00Z",
        "check-alerts --now 2025-03-09T18:00Z",
        "rebuild-reports --now 2025-03-09T18:00Z",
        "report --today 2025-03-09 --summary",
    ):
        main([*command.split(), "--warehouse", str(tmp_path)])

    warehouse = Warehouse(spark, tmp_path)
    output_tables = (
        tables.CAPTURES,
        tables.FRAMES,
        tables.ANNOTATED_FRAMES,
        tables.FOOTAGE_HOURLY_METRICS,
    )
    output_tables += (
        tables.HOURLY_METRICS,
        tables.ALERT_OUTBOX,
        tables.REPORT_SECTIONS,
        tables.SITE_SUMMARIES,
    )
    assert [
        table.name for table in output_tables if warehouse.read_written(table).isEmpty()
    ] == []
    exported_df = tables.ZONE_EVENTS.read_export(spark, tiny_dir)
    assert_results_equal(
        warehouse.read_written(tables.ZONE_EVENTS).filter("seq IS NULL"), exported_df
    )


def test_streaming_jobs_support_once_flag(spark, tmp_path):
    source_tables = {
        "queue": made_up.arrow(
            tables.DETECTIONS_RAW, queue(make_detection(), make_detection(), "broken")
        ),
        "frames": made_up.arrow(tables.FRAMES, [frame(at(60))]),
        "tracks": made_up.arrow(tables.TRACKS, [box(at(), 50, 50)]),
    }
    for name, table in source_tables.items():
        (tmp_path / name).mkdir()
        pq.write_table(table, tmp_path / name / "0.parquet")
    export_dir = made_up.export(tmp_path / "export", zones=[zone()])
    for command in (
        f"stream detection-ingest --queue {tmp_path}/queue --keep minute-stats --messages-per-batch 2",
        f"stream zone-transitions --frames {tmp_path}/frames --tracks {tmp_path}/tracks --files-per-batch 1 --final",
        "follow minute-stats",
    ):
        main(
            [
                *command.split(),
                "--once",
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--export",
                export_dir,
            ]
        )

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    transition_events = [(None, "enter"), (None, "exit")]
    queued_events = [(1, "enter"), (2, "enter")]
    assert (
        rows(warehouse.read(tables.ZONE_EVENTS), "seq", "event")
        == transition_events + queued_events
    )
    assert rows(warehouse.read(MINUTE_STATS), "bucket", "events") == [
        (at(), 1),
        (at(), 2),
        (at(60), 1),
    ]


def test_named_queries_can_be_listed_and_saved(spark, tiny_dir, tmp_path, capsys):
    main(["query"])
    assert "zone_flows: How people move" in capsys.readouterr().out
    main(
        [
            "query",
            "zone_label_positions",
            "--export",
            tiny_dir,
            "--output",
            str(tmp_path / "labels"),
        ]
    )
    assert (
        pq.read_table(tmp_path / "labels").num_rows
        == pq.read_table(f"{tiny_dir}/zones.parquet").num_rows
    )
    with pytest.raises(SystemExit):
        main(["query", "zone_flows"])


def test_named_queries_accept_time_arguments(spark, tmp_path):
    start = at(days=365)
    threshold = dict(zone_id=1, metric="occupancy", threshold=0.0)
    data = dict(
        cameras=[camera()],
        zones=[zone()],
        zone_thresholds=[threshold],
        zone_events=[event("enter", start)],
    )
    export_dir = made_up.export(tmp_path / "export", **data)
    hour_args = "--first-hour 2026-03-08T06:00 --last-hour 2026-03-08T07:00"
    for name, time_args, column, expected in (
        ("alert_episodes", "--until 2026-03-08T12:01Z", "checks_above", [3]),
        ("hourly_occupancy_full_hour", hour_args, "avg_occupancy", [0, 1]),
    ):
        main(
            [
                "query",
                name,
                *time_args.split(),
                "--export",
                export_dir,
                "--output",
                str(tmp_path / name),
            ]
        )
        assert sorted(pq.read_table(tmp_path / name)[column].to_pylist()) == expected
