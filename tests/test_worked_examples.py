"""Edge-case tests that check the named queries against hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from footfall.plans import named_queries
from footfall.plans.defaults import NOW
from tests import made_up
from tests.compare import rows
from tests.made_up import at, box, camera, event, frame, make_hourly_row, zone

# 12:00 UTC on 8 March is Saturday 07:00 local time.
MONDAY = date(2025, 3, 3)
FRIDAY = date(2025, 3, 7)
SATURDAY = date(2025, 3, 8)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on the given rows, defaulting to one camera with zones 1 and 2."""

    def run_query(name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        export_dir = made_up.export(
            tmp_path, **dict(cameras=[camera()], zones=[zone(1), zone(2)]) | tables
        )
        return rows(named_queries()[name](spark, export_dir), *columns)

    return run_query


def make_visit_events(
    enter_seconds: float, exit_seconds: float, track_id: int = 1, zone_id: int = 1
) -> list[dict]:
    return [
        event("enter", at(enter_seconds), track_id, zone_id),
        event("exit", at(exit_seconds), track_id, zone_id),
    ]


def test_peak_moments_break_ties_by_earliest_hour_then_lowest_zone_id(answer):
    metrics = [
        make_hourly_row(at(hours=n), z, max_occupancy=9 if (n, z) == (2, 2) else 4)
        for n in range(3)
        for z in (2, 1)
    ]
    actual = answer(
        "peak_moments", "position", "hour_utc", "zone_id", hourly_metrics=metrics
    )
    assert actual == [
        (1, at(hours=2), 2),
        (2, at(), 1),
        (3, at(), 2),
        (4, at(hours=1), 1),
        (5, at(hours=1), 2),
    ]


def test_busiest_slots_average_over_zones_and_weeks_and_break_ties_by_lowest_weekday(
    answer,
):
    metrics = [
        make_hourly_row(at(), 1, avg_occupancy=7),
        make_hourly_row(at(days=-7), 2, avg_occupancy=-1),
    ]
    metrics += [
        make_hourly_row(at(hours=-8), avg_occupancy=3),
        make_hourly_row(at(hours=1), avg_occupancy=0),
    ]
    actual = answer("busiest_slots", hourly_metrics=metrics)
    assert [row[2:] for row in actual] == [
        (1, 5, 23, 3.0, 1),
        (2, 6, 7, 3.0, 2),
        (3, 6, 8, 0.0, 1),
    ]


def test_quiet_slots_exclude_weekends_and_closed_hours(answer):
    metrics = [
        make_hourly_row(at(), avg_occupancy=0),
        make_hourly_row(at(days=-2), avg_occupancy=0, total_entries=0),
    ]
    metrics += [
        make_hourly_row(at(days=-1)),
        make_hourly_row(at(days=-8), avg_occupancy=0, total_entries=0),
        make_hourly_row(at(days=-5)),
    ]
    assert answer("quiet_slots", hourly_metrics=metrics) == [
        (1, 1, 5, 7, 0.5, 3),
        (1, 2, 1, 7, 1.0, 3),
    ]


def test_stay_profile_weights_dwell_time_by_entries(answer):
    metrics = [
        make_hourly_row(at(), avg_dwell_seconds=60),
        make_hourly_row(at(hours=1), avg_dwell_seconds=300, total_entries=1),
    ]
    metrics += [make_hourly_row(at(), 2, avg_occupancy=-1, total_entries=0)]
    actual = answer("zone_stay_profile", hourly_metrics=metrics)
    assert [row[4:] for row in actual] == [(4, 2.0, 2.0, 2.0), (0, -1.0, None, None)]


def test_rollup_distinguishes_null_location_from_tenant_total(answer):
    dimensions = dict(
        cameras=[camera(1), camera(2, location=None)],
        zones=[zone(1), zone(2, camera_id=2)],
    )
    metrics = [make_hourly_row(at(), 1), make_hourly_row(at(), 2, total_entries=4)]
    actual = answer(
        "daily_rollup_levels",
        "grain",
        "location",
        "entries",
        hourly_metrics=metrics,
        **dimensions,
    )
    assert actual[2:] == [
        ("site", None, 4),
        ("site", "Harbour", 3),
        ("tenant", None, 7),
    ]


def test_week_over_week_compares_only_hours_present_in_both_weeks(answer):
    metrics = [
        make_hourly_row(at(), total_entries=6),
        make_hourly_row(at(days=-7), total_entries=4, avg_occupancy=2),
    ]
    metrics += [make_hourly_row(at(hours=1)), make_hourly_row(at(days=-7, hours=2))]
    assert answer("week_over_week_change", hourly_metrics=metrics) == [
        (1, MONDAY, 1, 6, 4, 1.0, 2.0, 0.5)
    ]


def test_anomalies_require_absolute_score_above_five_and_more_than_six_days(answer):
    entries = {1: [16, 15, 5, 4, 10, 10, 10, 10, 10], 2: [99, 1, 1, 1, 1, 1]}
    metrics = [
        make_hourly_row(at(days=-n), z, total_entries=count)
        for z in entries
        for n, count in enumerate(entries[z])
    ]
    actual = answer("hourly_anomalies", hourly_metrics=metrics)
    assert actual == [
        (1, at(days=-3), 4, 10.0, 1.0, -6.0),
        (1, at(), 16, 10.0, 1.0, 6.0),
    ]


def test_enter_event_is_stale_at_exactly_the_timeout(answer):
    events = [
        event("enter", NOW - timedelta(minutes=age), age) for age in (60, 20, 19, -1)
    ] + [event(None, NOW, 7)]
    assert answer("occupancy_drift_audit", zone_events=events) == [
        (1, 2, 3, 2, 1, 1, 0),
        (2, 0, 0, 0, 0, 0, 0),
    ]


def test_event_can_fail_multiple_quality_checks(answer):
    events = [
        event("exit", at()),
        event("exit", at(), tenant_id=2, dwell_seconds=-1.0),
        event("exit ", at(), None, 9),
    ]
    actual = answer(
        "event_quality_audit", zone_events=[*events, event("enter", at(-1, hours=-7))]
    )
    assert actual == [
        (1, FRIDAY, 1, 0, 0, 0, 0, 0, 0, 0),
        (1, SATURDAY, 3, 1, 1, 1, 1, 1, 1, 1),
    ]


def test_delay_of_exactly_600_seconds_is_not_late(answer):
    events = [
        event("enter", at(second), id=n << 40)
        for n, second in enumerate((700, 100, 99, -1, 800))
    ]
    actual = answer(
        "late_event_audit", "ts", "late_seconds", "hour_closed", zone_events=events
    )
    assert actual == [(at(-1), 701.0, True), (at(99), 601.0, False)]


def test_rollups_are_expected_from_first_full_hour_after_zone_creation(answer):
    zones = [zone(1), zone(2, created_at=at(1, hours=2))]
    metrics = [make_hourly_row(at(hours=n)) for n in (0, 3, 4)]
    actual = answer("missing_rollup_hours", zones=zones, hourly_metrics=metrics)
    assert actual == [
        (1, at(hours=1), at(hours=2), 2),
        (2, at(hours=3), at(hours=4), 2),
    ]


def test_frame_gap_of_exactly_five_seconds_is_not_an_outage(answer):
    frames = [frame(at(second)) for second in (0, 0, 3, 8, 13.5)]
    assert answer("camera_frame_health", frames=frames) == [(1, 4, 1, 1, 0.25, 0.025)]


def test_companion_thresholds_of_40_pixels_and_80_percent_of_frames_are_inclusive(
    answer,
):
    frame_positions = [
        {1: (0, 0), 2: (24, 32 if n < 12 else 33), 3: (-40 if n < 11 else -41, 0)}
        for n in range(15)
    ]
    boxes = [
        box(at(n), *point, track, track)
        for n, positions in enumerate(frame_positions)
        for track, point in positions.items()
    ]
    assert answer("companion_tracks", tracks=boxes) == [(1, 1, at(), 2, at(), 15, 12)]


def test_stitching_thresholds_of_two_seconds_and_40_pixels_are_inclusive(answer):
    boxes = [
        box(at(0), 0, 0, 1),
        box(at(2), 24, 32, 2),
        box(at(2), -40, 0, 3, 1),
        box(at(4.5), 24, 32, 4),
    ]
    actual = answer(
        "track_stitching", "track_id", "person_track_id", "position", tracks=boxes
    )
    assert actual == [(1, 1, 1), (2, 1, 2), (3, 3, 1), (4, 4, 1)]


def test_track_paths_split_on_gaps_over_five_seconds(answer):
    boxes = [
        box(at(0), 0, 0),
        box(at(1), 30, 0),
        box(at(6), 30, 40),
        box(at(11.5), 0, 0),
    ]
    actual = answer("track_paths", tracks=boxes)
    assert actual == [
        (1, 1, at(0), at(6), 3, 70.0, 50.0, 30.0),
        (1, 1, at(11.5), at(11.5), 1, 0.0, 0.0, None),
    ]


def test_zone_flows_include_gaps_up_to_60_seconds_and_overlapping_visits(answer):
    gaps = {1: 60, 2: 61, 3: -5}
    events = [
        row
        for track, gap in gaps.items()
        for row in make_visit_events(0, 10, track)
        + make_visit_events(10 + gap, 99, track, 2)
    ]
    assert answer("zone_flows", zone_events=events) == [(1, 2, 2, 1.0, 30.0)]


def test_zone_visits_pair_exit_with_latest_enter_only(answer):
    events = [
        event(event_type, at(n), id=n)
        for n, event_type in enumerate(["enter", "enter", "ENTER", "exit", "exit"])
    ]
    actual = answer(
        "zone_visits", "event_id", "status", "stay_seconds", zone_events=events
    )
    assert actual == [(0, "no_exit", None), (1, "complete", 2.0), (4, "no_enter", None)]


def test_site_occupancy_deduplicates_people_across_zones_and_exit_time_is_exclusive(
    answer,
):
    events = (
        make_visit_events(0, 20)
        + make_visit_events(1, 20, zone_id=2)
        + make_visit_events(10, 30, 2)
        + make_visit_events(20, 30, 3)
        + make_visit_events(25, 25, 4)
    )
    assert answer("site_peak_occupancy", zone_events=events) == [
        (1, "Harbour", SATURDAY, 4, 2, at(10))
    ]


def test_change_feed_omits_visits_between_ticks_but_captures_timeouts(answer):
    actual = answer(
        "snapshot_change_feed",
        zone_events=[*make_visit_events(4.5, 6, 2), event("enter", at(1))],
    )
    assert actual == [(1, at(2), 1, 0), (1, at(2, hours=1), 0, 1)]


def test_threshold_sweep_does_not_rearm_when_zone_empties(answer):
    events = [
        row
        for track in (1, 2)
        for row in make_visit_events(0, 31, track) + make_visit_events(90, 100, track)
    ]
    assert answer("occupancy_threshold_sweep", zone_events=events)[:2] == [
        (1, 1, 3, 1),
        (1, 2, 0, 0),
    ]


def test_headcount_is_zero_for_empty_frames_and_points_on_zone_boundary(answer):
    boxes = [box(at(0), 50, 50), box(at(0), 60, 60, 2, 1), box(at(1), 100, 50)]
    actual = answer(
        "frame_headcounts",
        zones=[zone()],
        tracks=boxes,
        frames=[frame(at(n)) for n in (1, 2, 59, 60)],
    )
    assert actual == [(1, at(), 4, 1, 0.5, 2), (1, at(60), 1, 0, 0.0, 0)]


def test_heatmap_floors_cell_indices_and_coverage_excludes_zone_boundary(answer):
    boxes = [
        box(at(), x, 10, None, box_no) for box_no, x in enumerate((-1, 0, 19.5, 20))
    ]
    actual = answer("position_heatmap", tracks=boxes + boxes[:1])
    assert actual == [
        (1, -1, 0, 1, 0.25, 1),
        (1, 0, 0, 2, 0.5, 1),
        (1, 1, 0, 1, 0.25, 0),
    ]


def test_presence_ends_at_next_event_of_any_type_or_timeout(answer):
    events = [
        event("enter", at(minutes=30)),
        event("enter", at(), 2),
        event("lost", at(minutes=30), 2),
    ]
    actual = [
        row
        for row in answer("hourly_occupancy_without_ghosts", zone_events=events)
        if row[3]
    ]
    assert actual == [(at(), 1, 1.0, 1), (at(hours=1), 1, 0.5, 1)]
