"""Test that each query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

import sys

import pytest

from footfall.operators.ordered import EVENT_SLICE_SECONDS, FOOTAGE_SLICE_SECONDS
from footfall.plans import alerts, events, footage, live, named_queries, streams
from tests import made_up
from tests.compare import assert_results_equal, run_sql

QUERIES = named_queries()

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
} | {
    "threshold_alerts_replay": alerts.ALERT_LOG_SQL,
    "stream_camera_outages": streams.CAMERA_OUTAGES_SQL,
    "stream_event_dedup": streams.FIRST_DELIVERIES_SQL,
    "stream_frames_to_alerts": alerts.FOOTAGE_ALERT_LOG_SQL,
    "stream_ghost_expiries": streams.GHOST_EXPIRIES_SQL,
    "stream_hourly_occupancy": streams.ACTIVE_HOURS_SQL,
    "stream_late_footage": streams.QUEUED_TRANSITIONS_SQL,
    "stream_live_snapshot": live.NEWEST_SNAPSHOT_SQL,
    "stream_minute_dwell": events.MINUTE_DWELL_STATS_SQL,
    "stream_minute_stats": events.MINUTE_STATS_SQL,
    "stream_threshold_alerts": alerts.ALERT_LOG_SQL,
    "stream_trailing_dwell": streams.TRAILING_DWELL_SERIES_SQL,
    "stream_zone_transitions": footage.ZONE_TRANSITIONS_SQL,
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data(spark, data_dir, name):
    expected = run_sql(data_dir, STATEMENTS[name])
    assert expected.num_rows
    assert_results_equal(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_short_time_slices_and_no_broadcast(
    spark, awkward_dir, settings, name
):
    settings(
        {
            EVENT_SLICE_SECONDS: 7,
            FOOTAGE_SLICE_SECONDS: 3,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    expected = run_sql(awkward_dir, STATEMENTS[name])
    assert expected.num_rows
    assert_results_equal(QUERIES[name](spark, awkward_dir), expected)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return made_up.export(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
