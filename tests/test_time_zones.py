"""Local hourly and daily metrics follow the given time zone and match an event-by-event reference implementation."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from itertools import groupby, pairwise
from statistics import fmean
from zoneinfo import ZoneInfo

import pytest

from footfall import Warehouse
from footfall.jobs.events import partition_events_by_hour
from footfall.jobs.retention import archive_events
from footfall.jobs.rollups import compute_local_hourly_metrics, roll_up_business_days
from footfall.operators import business_days, hourly
from footfall.plans.defaults import FIRST_HOUR, LAST_HOUR
from footfall.session import materialize
from footfall.sources.tables import (
    BUSINESS_DAYS,
    LOCAL_HOURLY_METRICS,
    ZONE_EVENTS,
    ZONES,
    read_exports,
)
from tests.compare import assert_results_equal, rows, count_scanned_rows
from tests.made_up import at, event, export, make_dataframe, zone

QUARTER_HOUR = timedelta(minutes=15)

# (time zone, date, expected hours). Covers one-hour, half-hour and midnight offset transitions, and no transition.
DAYS = [
    ("America/St_Johns", date(2025, 3, 9), 23),
    ("America/St_Johns", date(2025, 11, 2), 25),
    ("Australia/Lord_Howe", date(2025, 4, 6), 24),
    ("America/Caracas", date(2016, 5, 1), 24),
    ("America/Havana", date(2025, 3, 9), 23),
    ("Asia/Kathmandu", date(2025, 3, 9), 24),
]


def reference_hourly_metrics(
    events: list[dict], start: datetime, end: datetime
) -> tuple:
    def occupancy_at(ts: datetime) -> int:
        return sum(
            1 if row["event"] == "enter" else -1 for row in events if row["ts"] <= ts
        )

    timestamps = sorted({row["ts"] for row in events if start <= row["ts"] < end})
    person_seconds = sum(
        occupancy_at(ts) * (next_ts - ts).total_seconds()
        for ts, next_ts in pairwise([*timestamps, end])
    )
    enters = [row for row in events if row["event"] == "enter" and row["ts"] < end]
    exits = [row for row in events if row["event"] == "exit" and row["ts"] >= start]
    durations = [
        min(x["ts"], end) - max(e["ts"], start)
        for e in enters
        for x in exits
        if e["track_id"] == x["track_id"]
    ]
    avg_dwell = (
        fmean(duration.total_seconds() for duration in durations) if durations else 0
    )
    entries = sum(row["ts"] >= start for row in enters)
    return (
        person_seconds / 3600 if timestamps else occupancy_at(start),
        max(map(occupancy_at, timestamps or [start])),
        avg_dwell,
        entries,
    )


@pytest.mark.parametrize(("time_zone", "day", "n_hours"), DAYS)
def test_hourly_and_daily_metrics_across_offset_transitions(
    spark, time_zone, day, n_hours
):
    tz = ZoneInfo(time_zone)
    rng = random.Random(time_zone)
    midnight = datetime(day.year, day.month, day.day, tzinfo=tz).astimezone(UTC)
    quarter_hours = [midnight + n * QUARTER_HOUR for n in range(-120, 220)]
    timestamps = rng.choices(quarter_hours, k=200)
    events = [
        event(rng.choice(["enter", "exit"]), ts, rng.randrange(9)) for ts in timestamps
    ]
    start = midnight - 5 * QUARTER_HOUR
    end = midnight + 108 * QUARTER_HOUR
    hour_starts = [ts for ts in quarter_hours if ts.astimezone(tz).minute == 0]
    expected_hours = [
        (a, *reference_hourly_metrics(events, a, b))
        for a, b in pairwise(hour_starts)
        if a < end and b > start
    ]

    inputs = make_dataframe(spark, ZONE_EVENTS, events), make_dataframe(
        spark, ZONES, [zone()]
    )
    hourly_df = materialize(
        business_days.local_hourly_metrics(*inputs, start, end, time_zone)
    )
    actual = rows(hourly_df.select("hour_utc", "hour_local", *hourly_df.columns[-4:]))
    assert [row[:2] for row in actual] == [
        (row[0], row[0].astimezone(tz).replace(tzinfo=None)) for row in expected_hours
    ]
    assert [row[2:] for row in actual] == [
        pytest.approx(row[1:]) for row in expected_hours
    ]

    expected_days = []
    day_starts = {ts.astimezone(tz).date(): ts for ts in reversed(quarter_hours)}
    for local_date, group in groupby(
        expected_hours, lambda row: row[0].astimezone(tz).date()
    ):
        day_rows = list(group)
        peak = max(day_rows, key=lambda row: row[2])
        bounds = day_starts[local_date], day_starts[local_date + timedelta(1)]
        aggregates = (
            len(day_rows),
            sum(row[4] for row in day_rows),
            pytest.approx(fmean(row[1] for row in day_rows)),
        )
        peak_label = peak[0].astimezone(tz).isoformat(timespec="minutes")[11:]
        expected_days.append(
            (
                time_zone,
                1,
                local_date,
                *bounds,
                *aggregates,
                peak[2],
                pytest.approx(peak[3]),
                peak_label,
            )
        )
    assert expected_days[1][5] == n_hours
    assert rows(business_days.business_days(hourly_df, time_zone)) == expected_days


def test_default_time_zone_matches_utc_hourly_metrics(spark, awkward_dir):
    args = *read_exports(spark, awkward_dir, ZONE_EVENTS, ZONES), FIRST_HOUR, LAST_HOUR
    assert_results_equal(
        hourly.hourly_metrics(*args, tz="America/Guayaquil"),
        hourly.hourly_metrics(*args),
    )


def test_rerun_upserts_per_time_zone_and_unknown_time_zone_writes_nothing(stocked):
    warehouse = stocked(zones=[zone()], zone_events=[event("enter", at())])
    for time_zone in ("Mars/Olympus", "UTC') OR ('1", ""):
        with pytest.raises(ValueError, match="Unknown time zone"):
            roll_up_business_days(warehouse, at(), at(hours=1), time_zone)
    assert warehouse.location(BUSINESS_DAYS) is None
    for time_zone, hours in (("Asia/Kolkata", 1), ("Etc/GMT+3", 1), ("Etc/GMT+3", 3)):
        roll_up_business_days(warehouse, at(), at(hours=hours), time_zone)
    assert rows(warehouse.read(BUSINESS_DAYS), "time_zone", "hours") == [
        ("Asia/Kolkata", 2),
        ("Etc/GMT+3", 3),
    ]
    assert warehouse.read(LOCAL_HOURLY_METRICS).count() == 5


@pytest.mark.parametrize(("time_zone", "day"), [DAYS[0][:2], DAYS[2][:2]])
def test_local_hourly_metrics_from_running_totals_match_full_recompute(
    stocked, time_zone, day
):
    tz = ZoneInfo(time_zone)
    rng = random.Random(time_zone)
    midnight = datetime(day.year, day.month, day.day, tzinfo=tz).astimezone(UTC)
    quarter_hours = [midnight + n * QUARTER_HOUR for n in range(-24, 48)]
    events = [
        event(rng.choice(["enter", "exit"]), ts, rng.randrange(20))
        for ts in 3 * quarter_hours
    ]
    start = midnight + QUARTER_HOUR
    end = midnight + 21 * QUARTER_HOUR
    hour_starts = [ts for ts in quarter_hours if ts.astimezone(tz).minute == 0]
    expected_hours = [
        (a, *reference_hourly_metrics(events, a, b))
        for a, b in pairwise(hour_starts)
        if a < end and b > start
    ]

    hourly_df = compute_local_hourly_metrics(
        stocked(zones=[zone()], zone_events=events), start, end, time_zone
    )
    actual = rows(hourly_df.select("hour_utc", *hourly_df.columns[-4:]))
    assert [row[0] for row in actual] == [row[0] for row in expected_hours]
    assert [row[1:] for row in actual] == [
        pytest.approx(row[1:]) for row in expected_hours
    ]


def test_rows_scanned_for_local_hour_do_not_grow_with_history(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    recent_events = [
        event(("enter", "exit")[n % 2], at(minutes=5 * n), n % 7) for n in range(30)
    ]
    scan_counts = []
    for days in (1, 30):
        history = recent_events + [
            event("enter", at(days=-1 - day), n)
            for day in range(days)
            for n in range(20)
        ]
        export_dir = export(
            tmp_path / f"export{days}", zones=[zone()], zone_events=history
        )
        partition_events_by_hour(
            warehouse := Warehouse(spark, tmp_path / f"warehouse{days}", export_dir)
        )
        scan_counts.append(
            count_scanned_rows(
                compute_local_hourly_metrics(
                    warehouse, at(minutes=30), at(minutes=90), "Asia/Kolkata"
                )
            )
        )
    assert 0 < scan_counts[0] == scan_counts[1]


def test_business_day_rolls_up_incrementally_without_reading_archive(stocked, tmp_path):
    events = [
        event("enter", at(days=-3), 1),
        event("enter", at(minutes=30), 2),
        event("exit", at(minutes=100), 1),
    ]
    warehouse = stocked(zones=[zone()], zone_events=events)
    archive_events(warehouse, at(days=-1))
    (archive_file,) = (tmp_path / "warehouse" / "archived_events").rglob("part-*")
    archive_file.write_text(
        "Corrupted on purpose, so that opening this file fails the test."
    )
    for minutes in (30, 90):
        roll_up_business_days(
            warehouse, at(minutes=minutes), at(minutes=minutes + 60), "Asia/Kolkata"
        )
    daily_df = warehouse.read(BUSINESS_DAYS)
    assert rows(
        daily_df, "hours", "entries", "peak_occupancy", "peak_dwell_seconds"
    ) == [(2, 1, 2, 3600.0)]
