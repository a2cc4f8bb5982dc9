"""Tests for the dashboard snapshot, threshold alerts and alert notifications."""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from footfall.jobs import live as jobs
from footfall.jobs.config import read_zone_locations
from footfall.operators import alerts, live
from footfall.plans.alerts import EXCEEDED_RULES_SQL, alert_messages
from footfall.sources.tables import (
    ALERT_OUTBOX,
    REPLAYED_ALERTS,
    SNAPSHOT,
    ZONE_EVENTS,
    ZONE_THRESHOLDS,
)
from tests.compare import assert_results_equal, rows, run_sql
from tests.made_up import at, camera, event, zone


def read_published_snapshots(warehouse) -> list[dict]:
    files = (Path(urlparse(uri).path) for uri in warehouse.read(SNAPSHOT).inputFiles())
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def test_snapshot_json_omits_null_metrics(stocked):
    events = [
        event("enter", at(minutes=-60), track_id=1),
        event("enter", at(minutes=-60, microseconds=1), track_id=2),
        event("enter", at(5), track_id=3),
        event("exit", at(minutes=-5), zone_id=2, dwell_seconds=99.0),
        event("exit", at(-1), zone_id=2, dwell_seconds=4.5),
        event("exit", at(-1), zone_id=None, dwell_seconds=-1.0),
    ]
    warehouse = stocked(
        zones=[zone(1), zone(2, ghost_timeout_minutes=2**31 - 1)], zone_events=events
    )
    jobs.publish_snapshot(warehouse, at())
    assert sorted(
        read_published_snapshots(warehouse), key=lambda record: record.get("zone", "")
    ) == [
        {"timestamp": "2025-03-08T12:00:00Z"} | metrics
        for metrics in (
            {},
            {"zone": "1", "occupancy": 2},
            {"zone": "2", "avg_dwell_seconds_5m": 4.5},
            {"zone": "null", "avg_dwell_seconds_5m": -1.0},
        )
    ]


def test_empty_site_still_publishes_snapshot(stocked):
    warehouse = stocked(zones=[zone()], zone_events=[event("enter", at())])
    jobs.publish_snapshot(warehouse)
    (record,) = read_published_snapshots(warehouse)
    assert record.keys() == {"timestamp"}
    assert record["timestamp"].endswith("Z")


@pytest.mark.parametrize("gap", [1, 2**33 + 1], ids=["dense", "sparse"])
def test_snapshot_has_one_line_per_zone_for_dense_and_sparse_ids(spark, gap):
    metrics_df = spark.range(25).selectExpr(
        f"id * {gap} AS zone_id", "id AS occupancy", "1D AS avg_dwell_seconds_5m"
    )
    lines_df = live.serialize_snapshot(metrics_df, at())
    assert lines_df.count() == 25 + 1
    assert_results_equal(
        live.parse_snapshot_lines(lines_df).drop("snapshot_ts"), metrics_df
    )


# The only check time at which the enter event at 100 s is over 20 minutes old and the one at 151 s is not.
AFTER_FIRST_TIMEOUT = at(minutes=22)


@pytest.fixture
def coming_and_going(stocked):
    """Return a warehouse with one zone whose occupancy goes 2, 0, 2, 1, 2 against an alert threshold of 1."""
    transitions = [("enter", 0), ("exit", 50), ("enter", 100)]
    events = [
        event(event_type, at(second), track_id)
        for event_type, second in transitions
        for track_id in (1, 2)
    ]
    return stocked(
        cameras=[camera()],
        zones=[zone(name="<b>Till</b>")],
        zone_thresholds=[
            dict(zone_id=1, metric="occupancy", threshold=1.0, level="critical")
        ],
        zone_events=[*events, event("exit", at(150), 2), event("enter", at(151), 2)],
    )


def test_alert_stays_active_when_zone_empties_and_replay_is_idempotent(
    coming_and_going,
):
    for until in (at(100), at(hours=1), at(hours=1)):
        jobs.replay_alerts(coming_and_going, until)
    alert_log = rows(
        coming_and_going.read(REPLAYED_ALERTS), "check_ts", "state", "value"
    )
    assert alert_log == [
        (at(0), "triggered", 2.0),
        (at(150), "resolved", 1.0),
        (at(180), "triggered", 2.0),
        (AFTER_FIRST_TIMEOUT, "resolved", 1.0),
    ]
    assert rows(coming_and_going.read(ALERT_OUTBOX), "check_ts") == [
        (at(0),),
        (at(180),),
    ]


def test_alert_transitions_depend_on_check_interval(coming_and_going):
    jobs.replay_alerts(coming_and_going, at(hours=1), timedelta(minutes=2))
    alert_log = rows(coming_and_going.read(REPLAYED_ALERTS), "check_ts", "state")
    assert alert_log == [(at(0), "triggered"), (AFTER_FIRST_TIMEOUT, "resolved")]


def test_episodes_count_checks_with_and_without_values(coming_and_going):
    warehouse = coming_and_going
    episodes_df = alerts.episodes(
        warehouse.read(ZONE_EVENTS),
        warehouse.read(ZONE_THRESHOLDS),
        read_zone_locations(warehouse),
        at(245),
    )
    assert rows(episodes_df) == [
        (1, "occupancy", at(0), at(150), 3, 2, 2.0),
        (1, "occupancy", at(180), None, 3, 0, 2.0),
    ]


def test_names_are_verbatim_in_subject_and_escaped_in_html(coming_and_going):
    jobs.check_alerts_once(coming_and_going, at(200))
    ((subject, html),) = rows(coming_and_going.read(ALERT_OUTBOX), "subject", "html")
    assert subject == "\U0001f6a8 Alerta de Ocupación: 2 personas en <b>Till</b>"
    assert "&lt;b&gt;Till" in html
    assert "<b>" not in html


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_each_exceeded_rule_produces_alert_message(spark, request, tables):
    export_dir = request.getfixturevalue(tables)
    exceeded_rules = sorted(
        run_sql(export_dir, EXCEEDED_RULES_SQL).to_pylist(),
        key=lambda row: (row["zone_id"], row["metric"]),
    )
    assert {row["metric"] for row in exceeded_rules} == {"occupancy", "dwell"}
    for rule, message in zip(
        exceeded_rules, rows(alert_messages(spark, export_dir)), strict=True
    ):
        icon, colour = (
            ("\U0001f6a8", "#DC2626")
            if rule["level"] == "critical"
            else ("\u26a0\ufe0f", "#F59E0B")
        )
        metric_text, title = {
            "occupancy": (
                f"Ocupación: {rule['value']:.0f} personas",
                "Alta Ocupación Detectada",
            ),
            "dwell": (
                "Permanencia: %dm %ds" % divmod(rule["value"], 60),
                "Tiempo de Permanencia Extendido",
            ),
        }[rule["metric"]]
        subject = f"{icon} Alerta de {metric_text} en {rule['zone_name']}"
        assert message[:6] == (
            rule["zone_id"],
            rule["metric"],
            pytest.approx(rule["value"]),
            colour,
            subject,
            title,
        )
        expected_parts = (
            rule["zone_name"],
            rule["camera_name"],
            f"{rule['threshold']:g}",
        )
        assert all(str(part) in message[6] for part in expected_parts)
        assert message[7]
