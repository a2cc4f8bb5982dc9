"""Tests that alert evaluation scales with the number of value changes rather than the number of checks."""

from __future__ import annotations

from footfall.functions.clock import SECOND
from footfall.operators import alerts
from footfall.sources.tables import ZONE_THRESHOLDS
from footfall.streaming.alerts import PENDING_EVENTS
from tests.compare import rows
from tests.made_up import make_dataframe


def test_readings_collapse_unchanged_means_and_exclude_late_exits_until_arrival(spark):
    exits = [(10, 10, 40.0), (100, 100, 20.0), (50, 290, 90.0)]
    pending = [
        (n, 1, n, ts * SECOND, arrival * SECOND, False, dwell)
        for n, (ts, arrival, dwell) in enumerate(exits)
    ]
    thresholds_df = make_dataframe(
        spark, ZONE_THRESHOLDS, [dict(zone_id=1, metric="dwell", threshold=1.0)]
    )
    checks = range(0, 600 * SECOND, 30 * SECOND)
    df = alerts.point_in_time_readings(
        spark.createDataFrame(pending, PENDING_EVENTS.schema), thresholds_df, checks
    )
    expected = [
        (30, 3, 40.0),
        (120, 6, 30.0),
        (300, 1, 50.0),
        (330, 1, 55.0),
        (360, 2, 20.0),
    ]
    assert rows(df, f"us div {SECOND}", "checks", "value") == expected


def test_keeps_only_readings_that_can_change_alert_state(spark):
    readings = [
        (1, "dwell", us, value, 5.0)
        for us, value in enumerate([1.0, 5.0, 6.0, 9.0, 5.0, 2.0])
    ]
    df = spark.createDataFrame(
        readings, "zone_id long, metric string, us long, value double, threshold double"
    )
    assert rows(alerts.state_change_candidates(df), "us") == [(0,), (2,), (4,)]
