"""Tests for hourly metric definitions and maintenance of the hourly rollup table."""

from __future__ import annotations

from datetime import timedelta

import pytest

from footfall import Warehouse
from footfall.functions import clock
from footfall.jobs import rollups
from footfall.jobs.events import ingest_detections, partition_events_by_hour
from footfall.operators import hourly
from footfall.operators.visits import complete_visits
from footfall.plans.rollups import REFRESHED_HOURS_SQL, queue_to_hourly_refresh
from footfall.sources.tables import (
    DETECTIONS_RAW,
    HOURLY_METRICS,
    ZONE_EVENTS,
    ZONES,
    read_exports,
)
from tests import by_hand, made_up
from tests.compare import assert_results_equal, rows, count_scanned_rows, run_sql
from tests.made_up import (
    at,
    make_detection,
    event,
    make_dataframe,
    make_hourly_row,
    queue,
    zone,
)


def compute_noon_metrics(spark, events):
    """Return mean occupancy, peak occupancy, dwell time and entry count for the hour starting at noon."""
    metrics_df = hourly.hourly_metrics(
        make_dataframe(spark, ZONE_EVENTS, events),
        make_dataframe(spark, ZONES, [zone()]),
        at(),
        at(),
    )
    (row,) = rows(metrics_df)
    return row[2:]


def test_events_with_equal_timestamps_are_applied_together(spark):
    events = [event("enter", at(), 1), event("enter", at(), 2), event("lost", at(), 3)]
    assert compute_noon_metrics(spark, events) == (1.0, 1, 0.0, 2)


def test_hour_without_events_carries_occupancy_forward_even_if_negative(spark):
    assert compute_noon_metrics(
        spark, [event(None, at(-1)), event("enter", at(hours=1))]
    ) == (-1.0, -1, 0.0, 0)


def test_only_full_hour_occupancy_includes_time_before_first_event(spark):
    events = [
        *(event("enter", at(-5), track_id) for track_id in (1, 2, 3)),
        event("enter", at(minutes=30), 4),
    ]
    assert compute_noon_metrics(spark, events) == (2.0, 4, 0.0, 1)
    zones_df = make_dataframe(spark, ZONES, [zone()])
    full_hour_df = hourly.full_hour_occupancy(
        make_dataframe(spark, ZONE_EVENTS, events), zones_df, at(), at()
    )
    assert rows(full_hour_df) == [(at(), 1, 3, 3.5, 4, 4)]


def test_standard_dwell_uses_all_enter_exit_pairs_unlike_paired_dwell(spark):
    events = [event("enter", at(0)), event("exit", at(100)), event("enter", at(1000))]
    assert compute_noon_metrics(spark, events)[2] == (100 - 900) / 2
    assert rows(
        hourly.paired_dwell(complete_visits(make_dataframe(spark, ZONE_EVENTS, events)))
    ) == [(at(), 1, 1, 100.0)]


def test_dwell_avoids_join_explosion_on_skewed_track(spark):
    events_df = spark.range(200_000).selectExpr(
        "1L AS zone_id",
        "1L AS track_id",
        "IF(id % 2 = 0, 'enter', 'exit') AS event",
        f"timestamp_micros({clock.to_micros(at())}L + id * 10000) AS ts",
    )
    (row,) = rows(
        hourly.hourly_metrics(
            events_df, make_dataframe(spark, ZONES, [zone()]), at(), at()
        )
    )
    assert row[3:] == (1, pytest.approx(0.01), 100_000)


def test_range_rollup_matches_per_hour_rollups(spark, awkward_dir):
    events_df, zones_df = read_exports(spark, awkward_dir, ZONE_EVENTS, ZONES)
    hours = [at(hours=offset) for offset in range(5, 9)]
    per_hour_rows = [
        row
        for hour in hours
        for row in rows(hourly.hourly_metrics(events_df, zones_df, hour, hour))
    ]
    assert (
        rows(hourly.hourly_metrics(events_df, zones_df, hours[0], hours[-1]))
        == per_hour_rows
    )


def test_repeated_rollup_replaces_only_matching_rows(stocked):
    other_rows = [make_hourly_row(at(), zone_id=9), make_hourly_row(at(hours=1))]
    warehouse = stocked(
        zones=[zone()],
        zone_events=[event("enter", at())],
        hourly_metrics=[make_hourly_row(at()), *other_rows],
    )
    for _ in range(2):
        rollups.roll_up_hour(warehouse, "2025-03-08T07:45:00-05:00")
    assert rows(warehouse.read(HOURLY_METRICS)) == [
        (at(), 1, 1.0, 1, 0.0, 1),
        *(tuple(r.values()) for r in other_rows),
    ]


def test_rollup_prunes_other_hours_and_accounts_for_late_events(
    spark, stocked, tmp_path
):
    warehouse = stocked(zones=[zone()])
    history = [
        make_detection(track_id=day, ts=f"2025-03-0{day}T12:00:00Z")
        for day in range(1, 9)
    ]
    late_messages = [
        make_detection(track_id=1, event="exit", ts="2025-03-01T13:00:00Z")
    ]
    late_messages += [
        make_detection(track_id=5, event="exit", ts="2025-03-09T00:00:00Z")
    ]
    for messages, expected in (
        (queue(*history), (8.0, 8, 0.0, 1)),
        (queue(*late_messages, first_seq=9), (7.0, 7, 3600.0, 1)),
    ):
        ingest_detections(warehouse, make_dataframe(spark, DETECTIONS_RAW, messages))
        rollups.roll_up_hour(warehouse, at())
        assert rows(warehouse.read(HOURLY_METRICS)) == [(at(), 1, *expected)]
        for path in (tmp_path / "warehouse" / "zone_events").rglob("part-*"):
            if "event_date=2025-03-08/event_hour=12/" not in str(path):
                path.write_text(
                    "Corrupted on purpose, so that opening this file again fails the test."
                )


@pytest.mark.parametrize("reuses_ids", [False, True])
def test_scanned_row_count_is_independent_of_history_size(
    spark, tmp_path, settings, reuses_ids
):
    settings({"spark.sql.adaptive.enabled": "false"})
    hours = hourly.hours_between(at(), at())
    scanned_counts = []
    recent_events = [
        event(event_type, at(minutes=3 * n), n % 12)
        for n in range(30)
        for event_type in ("enter", "exit")[n % 2 :]
    ]
    for days in (1, 100):
        tracks = [
            (day, n if reuses_ids else 20 * day + n)
            for day in range(days)
            for n in range(20)
        ]
        history = recent_events + [
            event("enter", at(days=-1 - day), track_id) for day, track_id in tracks
        ]
        export_dir = made_up.export(
            tmp_path / f"export{days}", zones=[zone()], zone_events=history
        )
        partition_events_by_hour(
            warehouse := Warehouse(spark, tmp_path / f"warehouse{days}", export_dir)
        )
        metrics_df = rollups.compute_hourly_metrics(
            warehouse, hourly.uniform_spans(warehouse.read(ZONES), hours), hours
        )
        scanned_counts.append(count_scanned_rows(metrics_df))
        assert rows(metrics_df)[0][2:] == pytest.approx(
            compute_noon_metrics(spark, history)
        )
    assert 0 < scanned_counts[0] == scanned_counts[1] < 4 * len(recent_events)


def test_rollup_defaults_to_previous_hour(stocked):
    warehouse = stocked(zones=[zone()])
    start_time = clock.instant()
    rollups.roll_up_hour(warehouse)
    ((hour,),) = rows(warehouse.read(HOURLY_METRICS), "hour_utc")
    assert hour + timedelta(hours=1) in (
        clock.truncate_to_hour(start_time),
        clock.truncate_to_hour(clock.instant()),
    )


def test_backfill_rejects_reversed_range(stocked):
    with pytest.raises(ValueError, match="after the last"):
        rollups.backfill(stocked(), at(hours=1), at())


def test_sample_backlog_refreshes_affected_hours(spark, data_dir):
    accepted_events = made_up.arrow(
        ZONE_EVENTS,
        by_hand.parse_valid_detections(by_hand.table(data_dir, "detections_raw")),
    )
    expected = run_sql(data_dir, REFRESHED_HOURS_SQL, accepted_events=accepted_events)
    assert_results_equal(queue_to_hourly_refresh(spark, data_dir), expected)


def test_retry_after_failure_between_ingest_and_rollup_does_not_duplicate_events(
    stocked, monkeypatch
):
    backlog = queue(
        make_detection(), "broken", make_detection(zone_id=2, ts="2025-03-09T00:00:00Z")
    )
    warehouse = stocked(
        zones=[zone(1), zone(2)],
        detections_raw=backlog,
        hourly_metrics=[make_hourly_row(at())],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(hourly, "span_metrics", lambda *_: 1 / 0)
        rollups.catch_up(warehouse, warehouse.read(DETECTIONS_RAW), at(hours=1))
    refreshed_df = rollups.catch_up(
        warehouse, warehouse.read(DETECTIONS_RAW), at(hours=1)
    )
    assert rows(refreshed_df) == [
        (at(), 1, 1.0, 1, 0.0, 1, True),
        (at(hours=1), 1, 1.0, 1, 0.0, 0, False),
    ]
    assert warehouse.read(ZONE_EVENTS).count() == 2
    assert_results_equal(warehouse.read(HOURLY_METRICS), refreshed_df.drop("replaced"))
