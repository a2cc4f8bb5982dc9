"""Threshold alerting, implemented as two chained streaming queries.

The first computes readings from events, using joins and windows that mitigate skew from hot zones, and emits those that
can change a rule's state. The second tracks that state in Spark's state store and gets at most one row per rule and check.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from footfall.functions import clock, to_columns
from footfall.jobs.config import read_zone_locations
from footfall.operators import alerts, notifications
from footfall.operators.alerts import RULE_KEY
from footfall.operators.ordered import with_preceding_max
from footfall.sources.tables import (
    ALERT_LOG,
    ALERT_OUTBOX,
    REPLAYED_ALERTS,
    ZONE_THRESHOLDS,
    Table,
)
from footfall.sources.warehouse import Warehouse
from footfall.streaming.job import Batch, Follower
from footfall.streaming.timed import TimedFollower

ALERT_READINGS = Table(
    "alert_readings",
    dict(
        {
            name: sql_type
            for name, sql_type in ALERT_LOG.columns.items()
            if name not in ("check_ts", "state")
        },
        us="bigint",
    ),
)
# Buffered events that may still be needed by an open check.
PENDING_EVENTS = Table(
    "pending_events",
    dict.fromkeys(("id", "zone_id", "track_id", "us", "seen_us"), "bigint")
    | dict(is_enter="boolean", dwell_seconds="double"),
)


class AlertStates(Follower):
    """Append rule state transitions to the alert log, and one notification per triggered alert to the outbox."""

    name = "alert_states"
    outputs = (ALERT_LOG, ALERT_OUTBOX)

    def stream(self) -> DataFrame:
        def emit_transitions(
            key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            """Yield the readings that change a rule's alert state. State is stored only while the alert is active."""
            pdf = pd.concat(pdf_iter, ignore_index=True)
            sort_order = pdf["us"].to_numpy().argsort()
            above_threshold = (pdf["value"].to_numpy() > pdf["threshold"].to_numpy())[
                sort_order
            ]
            transition_indices = sort_order[
                above_threshold != np.append(state.exists, above_threshold[:-1])
            ]
            if above_threshold[-1]:
                state.update((True,))
            else:
                state.remove()
            if len(transition_indices):
                yield pd.DataFrame(
                    pdf.to_numpy(object)[transition_indices],
                    columns=pdf.columns,
                    dtype=object,
                )

        reader = self.warehouse.spark.readStream.schema(ALERT_READINGS.schema).option(
            "recursiveFileLookup", "true"
        )
        readings_by_rule = reader.parquet(
            self.warehouse.folder.make(ALERT_READINGS.name)
        ).groupBy(*RULE_KEY)
        return readings_by_rule.applyInPandasWithState(
            emit_transitions,
            ALERT_READINGS.schema,
            "raised boolean",
            "append",
            GroupStateTimeout.NoTimeout,
        )

    def step(self, batch: Batch, rows: DataFrame) -> None:
        log_df = batch.cache(
            alerts.to_log_entries(
                rows.where(f"us > {clock.EARLIEST}L"), "zone_name", "camera_name"
            )
        )
        notifications_df = notifications.build_notifications(
            log_df.where("state = 'triggered'")
        )
        batch.write(ALERT_LOG, log_df)
        batch.write(
            ALERT_OUTBOX, self.warehouse.new_rows(ALERT_OUTBOX, notifications_df)
        )


class ThresholdAlerts(TimedFollower):
    """Evaluate each threshold check once the watermark passes it, even for idle zones, and log the alerts.

    Checks start at ``since``, seeded with the alerts that a historical replay left active at that time. A check
    includes the events that arrived before it closed. Events in one batch are treated as arriving together unless
    ``in_id_order`` is set, in which case the log for a queue source is independent of batch boundaries and pauses.
    """

    name = "threshold_alerts"
    outputs = (ALERT_READINGS,)

    def __init__(
        self,
        warehouse: Warehouse,
        period: timedelta = alerts.CHECK_PERIOD,
        since: datetime | None = None,
        in_id_order: bool = False,
        **timing_options,
    ):
        super().__init__(warehouse, [AlertStates(warehouse)], **timing_options)
        self.period = self.trigger_period = period
        self.since = since or clock.MIN_TIMESTAMP
        self.in_id_order = in_id_order

    def rules(self) -> DataFrame:
        """Return the rules that can fire, each effective from ``rule_from_us`` to ``rule_to_us`` (exclusive)."""
        rules_df = alerts.alert_rules(
            self.warehouse.read(ZONE_THRESHOLDS), read_zone_locations(self.warehouse)
        )
        return rules_df.selectExpr(
            "*", f"{clock.EARLIEST}L AS rule_from_us", f"{clock.LATEST}L AS rule_to_us"
        )

    def step(self, batch: Batch, rows: DataFrame) -> None:
        period_us = clock.to_micros(self.period)
        lookback_us = clock.to_micros(alerts.ALERT_TIMEOUT)
        first_open_us = batch.notes.get(
            "first_open_us", _round_up(clock.to_micros(self.since), period_us)
        )
        events_df = self._timed(rows).where(f"us > {first_open_us - lookback_us}L")
        count, max_clock_us, retractions = events_df.selectExpr(
            "count(*)", "max(clock_us)", "count_if(weight < 0)"
        ).first()
        external_us = self.outside_clock_us() - clock.to_micros(self.lateness)
        watermark_us = min(
            external_us if max_clock_us is None else max(external_us, max_clock_us),
            self.until_us + 1,
        )
        checks = range(
            first_open_us,
            max(first_open_us, _round_up(watermark_us, period_us)),
            period_us,
        )
        if not (count or checks):
            return

        pending_df = self.recall(PENDING_EVENTS).union(self._as_seen(events_df))
        if retractions:
            pending_df = pending_df.join(
                events_df.where("weight < 0"), "id", "left_anti"
            )
        pending_df = batch.cache(pending_df)
        readings_df = self._raised_before(batch)
        if checks:
            rules_df = batch.cache(self.rules())
            due_df = alerts.join_effective_rules(
                alerts.point_in_time_readings(pending_df, rules_df, checks),
                rules_df,
                self.period,
            )
            readings_df = readings_df.union(
                alerts.state_change_candidates(due_df).select(*ALERT_READINGS.columns)
            )
        if checks or not batch.notes:
            batch.write(ALERT_READINGS, readings_df)
        batch.write(
            PENDING_EVENTS, pending_df.where(f"us > {checks.stop - lookback_us}L")
        )
        batch.notes["first_open_us"] = checks.stop

    def _timed(self, events_df: DataFrame) -> DataFrame:
        """Add the event time ``us`` and ``clock_us``, the event's watermark (if any), which closes earlier checks."""
        last_check_us = min(
            self.until_us - self.until_us % clock.to_micros(self.period),
            clock.to_micros(clock.instant()),
        )
        watermark = f"IF(NOT is_history AND us <= {last_check_us}L, us - {clock.to_micros(self.lateness)}L, NULL) AS clock_us"
        return events_df.selectExpr("*", "unix_micros(ts) AS us").selectExpr(
            "*", watermark
        )

    def _as_seen(self, events_df: DataFrame) -> DataFrame:
        inserts_df = events_df.where("weight > 0")
        if self.in_id_order:
            inserts_df = with_preceding_max(
                inserts_df, ["is_history"], "id", "clock_us", "closed_us"
            )
        return inserts_df.where("zone_id IS NOT NULL").selectExpr(
            "id",
            "zone_id",
            "track_id",
            "us",
            "greatest(us, closed_us)" if self.in_id_order else "us",
            "event <=> 'enter'",
            "IF(event = 'exit', dwell_seconds, NULL)",
        )

    def _raised_before(self, batch: Batch) -> DataFrame:
        """On the first batch, return a seed reading at ``clock.EARLIEST`` for each alert the replay left active."""
        empty_df = ALERT_READINGS.empty(self.warehouse.spark)
        if batch.notes or not self.warehouse.location(REPLAYED_ALERTS):
            return empty_df
        history_df = self.warehouse.read_during(
            REPLAYED_ALERTS, [(clock.EARLIEST, clock.to_micros(self.since))]
        )
        active_df = (
            history_df.groupBy(*RULE_KEY)
            .agg(*to_columns("max_by(state, check_ts) AS state"))
            .where("state = 'triggered'")
        )
        seeds_df = active_df.selectExpr(
            *RULE_KEY, f"{clock.EARLIEST}L AS us", "1D AS value", "0D AS threshold"
        )
        return empty_df.unionByName(seeds_df, allowMissingColumns=True)


def _round_up(us: int, step: int) -> int:
    return us + -us % step
