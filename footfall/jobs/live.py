"""Batch jobs that compute the dashboard snapshot and threshold alerts from the stored events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from footfall.functions import clock
from footfall.jobs.config import read_zone_locations
from footfall.jobs.events import read_recent_events
from footfall.operators import alerts, live, notifications
from footfall.sources.tables import (
    ALERT_OUTBOX,
    REPLAYED_ALERTS,
    SNAPSHOT,
    ZONE_EVENTS,
    ZONE_THRESHOLDS,
    ZONES,
)
from footfall.sources.warehouse import Warehouse


def publish_snapshot(warehouse: Warehouse, now: datetime | str | None = None) -> None:
    """Replace the dashboard's JSON snapshot with one as of ``now``, which defaults to the current time."""
    now = clock.instant(now)
    warehouse.replace(
        {
            SNAPSHOT: live.serialize_snapshot(
                compute_snapshot_metrics(warehouse, now), now
            )
        }
    )


def compute_snapshot_metrics(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Compute each zone's occupancy and recent dwell time from the events in the lookback window."""
    zones = warehouse.read(ZONES)
    lookback = max(live.longest_timeout(zones), live.DWELL_WINDOW)
    return live.snapshot_from_events(
        read_recent_events(warehouse, clock.before(now, lookback)), zones, now
    )


def check_alerts_once(warehouse: Warehouse, now: datetime | str | None = None) -> None:
    """Add a notification to the outbox for every rule breached at ``now``, regardless of earlier alerts."""
    now = clock.instant(now)
    rules = alerts.alert_rules(
        warehouse.read(ZONE_THRESHOLDS), read_zone_locations(warehouse)
    )
    breaches = alerts.current_breaches(
        read_recent_events(warehouse, now - alerts.ALERT_TIMEOUT), rules, now
    )
    warehouse.append_new(ALERT_OUTBOX, notifications.build_notifications(breaches))


def replay_alerts(
    warehouse: Warehouse,
    until: datetime | str | None = None,
    period: timedelta = alerts.CHECK_PERIOD,
) -> None:
    """Rebuild the alert log from the full event table, and add a notification for each alert that has none yet."""
    thresholds = warehouse.read(ZONE_THRESHOLDS)
    readings = alerts.readings(
        warehouse.read(ZONE_EVENTS), thresholds, clock.instant(until), period
    )
    warehouse.replace(
        {
            REPLAYED_ALERTS: alerts.state_changes(
                readings, thresholds, read_zone_locations(warehouse)
            )
        }
    )
    triggered = warehouse.read(REPLAYED_ALERTS).filter("state = 'triggered'")
    warehouse.append_new(ALERT_OUTBOX, notifications.build_notifications(triggered))
