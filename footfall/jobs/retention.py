"""Event table retention: archive old events without affecting metrics computed afterwards."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime

from footfall.functions import clock
from footfall.jobs.events import (
    get_archive_cutoff,
    partition_events_by_hour,
    read_recent_events,
)
from footfall.operators import live
from footfall.operators.alerts import ALERT_TIMEOUT
from footfall.sources.tables import ARCHIVED_EVENTS, CARRIED_EVENTS, ZONE_EVENTS, ZONES
from footfall.sources.warehouse import Warehouse
from footfall.streaming.backlog import get_pending_batches
from footfall.streaming.totals import EventTotals

_log = logging.getLogger(__name__)


def archive_events(
    warehouse: Warehouse,
    cutoff: datetime | str,
    retired_consumers: Collection[str] = (),
) -> None:
    """Archive the events older than ``cutoff``, truncated to the hour.

    The running totals used by rollups are updated first, and the recent events that snapshots need are carried over.
    Partitions are then moved one at a time, so each event is always in exactly one of the two tables and an
    interrupted run is safe to retry.

    Consumers do not read the archive, so a batch that any of them has not finished is left for a later run, as are
    late-arriving batches. Consumers in ``retired_consumers`` do not block archiving.
    """
    partition_events_by_hour(warehouse)
    folder = warehouse.folder
    cutoff = clock.from_micros(
        max(
            clock.to_micros(clock.truncate_to_hour(cutoff)),
            get_archive_cutoff(warehouse),
        )
    )
    # List the partitions before updating the totals, so none is archived without being counted.
    partitions = [
        path.split("/", 2)[1:]
        for path in folder.matching(
            f"{ZONE_EVENTS.name}/batch=*/event_date=*/event_hour=*"
        )
    ]
    expired = [
        (batch, hour)
        for batch, hour in partitions
        if ZONE_EVENTS.period(hour)[0] < clock.to_micros(cutoff)
    ]
    EventTotals(warehouse).catch_up()
    pending_batches = _get_pending_batches(
        warehouse, {batch for batch, _ in expired}, retired_consumers
    )
    _carry_over_live_events(warehouse, cutoff)
    for batch, hour in expired:
        if batch not in pending_batches:
            folder.move(
                f"{ZONE_EVENTS.name}/{batch}/{hour}",
                f"{ARCHIVED_EVENTS.name}/{hour}/{batch}",
            )
    _archive_batch_stats(warehouse)


def _get_pending_batches(
    warehouse: Warehouse, batches: set[str], retired_consumers: Collection[str]
) -> set[str]:
    pending_batches = set()
    for consumer, unread in get_pending_batches(warehouse, batches).items():
        if unread and consumer not in retired_consumers:
            _log.warning(
                "%d batches stay in the event table until %s has read them",
                len(unread),
                consumer,
            )
            pending_batches.update(unread)
    return pending_batches


def _carry_over_live_events(warehouse: Warehouse, cutoff: datetime) -> None:
    lookback = max(live.longest_timeout(warehouse.read(ZONES)), ALERT_TIMEOUT)
    expiring_events = read_recent_events(
        warehouse, clock.before(cutoff, lookback)
    ).filter(f"ts < {clock.timestamp_literal(cutoff)}")
    warehouse.folder.make(ARCHIVED_EVENTS.name)
    warehouse.replace(
        {
            CARRIED_EVENTS: live.compact_snapshot_state(
                expiring_events, lookback, cutoff
            )
        },
        cut_off_us=clock.to_micros(cutoff),
    )


def _archive_batch_stats(warehouse: Warehouse) -> None:
    """Archive batches that have no events left, except each source's latest, which determines its next batch number."""
    folder = warehouse.folder
    batches = folder.matching(f"{ZONE_EVENTS.name}/batch=*")
    latest_per_source = {batch.rpartition("-")[0]: batch for batch in batches}.values()
    for batch in batches:
        if batch not in latest_per_source and not folder.last(
            f"{batch}/event_date=*/event_hour=*"
        ):
            folder.move(
                batch, f"{ARCHIVED_EVENTS.name}/_receipts/{batch.rpartition('=')[2]}"
            )
