"""Tests for reports and trends computed in a named time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from footfall.cli import main
from footfall.jobs import reports as jobs
from footfall.operators.trends import week_over_week
from footfall.plans import fragments, reports, trends
from footfall.sources.tables import HOURLY_METRICS, REPORT_SECTIONS, SITE_SUMMARIES
from tests.compare import assert_results_equal, rows, run_sql
from tests.made_up import at, camera, make_dataframe, make_hourly_row, zone

STATEMENTS = {
    reports.weekly_report_rows: reports.WEEKLY_REPORT_ROWS_SQL,
    reports.weekly_report: reports.WEEKLY_REPORT_SQL,
    trends.peak_moments: trends.PEAK_MOMENTS_SQL,
    trends.busiest_slots: trends.BUSIEST_SLOTS_SQL,
    trends.quiet_slots: trends.QUIET_SLOTS_SQL,
    trends.zone_stay_profile: trends.ZONE_STAY_PROFILE_SQL,
    trends.daily_rollup_levels: trends.DAILY_ROLLUP_LEVELS_SQL,
    trends.hourly_anomalies: trends.HOURLY_ANOMALIES_SQL,
}

# Weeks with a DST transition on Sunday, as (time zone, Monday, number of hours starting in that week).
WEEKS = [
    ("Europe/Madrid", date(2025, 3, 24), 167),
    ("America/St_Johns", date(2025, 10, 27), 169),
]


def hours_around(monday: date) -> list[datetime]:
    midnight = datetime(monday.year, monday.month, monday.day, tzinfo=UTC)
    return [midnight + timedelta(hours=offset) for offset in range(-8 * 24, 15 * 24)]


# Casablanca sets its clocks back within the sample date range. Chatham is at UTC+13:45.
@pytest.mark.parametrize("time_zone", ["Africa/Casablanca", "Pacific/Chatham"])
@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql_in_local_time_zone(
    spark, data_dir, query, time_zone
):
    local_sql = STATEMENTS[query].replace(
        fragments.local("hour_utc"), f"timezone('{time_zone}', hour_utc)"
    )
    assert local_sql != STATEMENTS[query]
    assert_results_equal(
        query(spark, data_dir, time_zone=time_zone), run_sql(data_dir, local_sql)
    )


@pytest.mark.parametrize(("time_zone", "monday", "n_hours"), WEEKS)
def test_report_lists_each_hour_once_across_dst_transition(
    stocked, time_zone, monday, n_hours
):
    hours = hours_around(monday)
    end = monday + timedelta(weeks=1)
    warehouse = stocked(
        cameras=[camera()],
        zones=[zone()],
        hourly_metrics=[make_hourly_row(hour) for hour in hours],
    )
    main(
        [
            "report",
            "--today",
            str(end),
            "--time-zone",
            time_zone,
            "--warehouse",
            warehouse.folder.path(""),
        ]
    )
    local_hours = [hour.astimezone(ZoneInfo(time_zone)) for hour in hours]
    expected = [
        f"- {time:%A, %H:%M}" for time in local_hours if monday <= time.date() < end
    ]
    (text,) = jobs.read_report(warehouse, monday, end)
    assert [line.partition(": ")[0] for line in text.splitlines()[1:]] == expected
    assert len(expected) == n_hours


@pytest.mark.parametrize(
    ("time_zone", "monday"), [WEEKS[0][:2], ("Australia/Lord_Howe", date(2025, 3, 31))]
)
def test_week_over_week_change_is_zero_for_same_local_traffic_across_dst(
    spark, time_zone, monday
):
    tz = ZoneInfo(time_zone)
    hourly_rows = [
        make_hourly_row(hour, total_entries=hour.astimezone(tz).hour ** 2)
        for hour in hours_around(monday)
    ]
    lunch_hours_df = make_dataframe(spark, HOURLY_METRICS, hourly_rows).filter(
        "total_entries BETWEEN 11 * 11 AND 14 * 14"
    )
    comparison_df = week_over_week(lunch_hours_df, time_zone).filter(
        f"week_start = date_add(DATE '{monday}', 7)"
    )
    assert rows(comparison_df, "hours", "entries_change") == [(7 * 4, 0.0)]


def test_summary_times_and_report_due_date_use_local_time_zone(stocked):
    warehouse = stocked(
        cameras=[camera()],
        zones=[zone(name="Till")],
        hourly_metrics=[make_hourly_row(at(hours=7))],
    )
    jobs.write_summary(warehouse, date(2025, 3, 9), "Asia/Kolkata")
    ((text,),) = rows(warehouse.read(SITE_SUMMARIES), "report_text")
    assert "más lleno el domingo a las 00:30" in text
    assert "1. Till, el domingo a las 00:30" in text
    for time_zone, expected_count in (("UTC", 0), ("Asia/Kolkata", 1)):
        jobs.rebuild_reports(warehouse, at(hours=8), time_zone)
        assert warehouse.read(REPORT_SECTIONS).count() == expected_count


@pytest.mark.parametrize(
    "job", [jobs.write_report, jobs.write_summary, jobs.rebuild_reports]
)
def test_unknown_time_zone_raises_before_writing(stocked, job):
    warehouse = stocked(
        cameras=[camera()], zones=[zone()], hourly_metrics=[make_hourly_row(at())]
    )
    for time_zone in ("Mars/Olympus", "UTC') OR ('1", ""):
        with pytest.raises(ValueError, match="Unknown time zone"):
            job(warehouse, time_zone=time_zone)
    assert warehouse.folder.matching("[a-z]*") == []


def test_report_prunes_partitions_of_other_weeks(spark, stocked, tmp_path):
    warehouse = stocked(cameras=[camera()], zones=[zone()])
    warehouse.upsert(
        HOURLY_METRICS,
        make_dataframe(
            spark, HOURLY_METRICS, [make_hourly_row(at(days=n)) for n in (-20, 0, 9)]
        ),
    )
    for path in (tmp_path / "warehouse" / "hourly_metrics").rglob("part-*"):
        if "hour_date=2025-03-08/" not in str(path):
            path.write_text(
                "Corrupted on purpose, so that opening this file fails the test."
            )
    jobs.write_report(warehouse, date(2025, 3, 9))
    assert rows(warehouse.read(REPORT_SECTIONS), "hour_lines") == [(1,)]
