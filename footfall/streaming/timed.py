"""Watermark handling for time-driven event consumers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from footfall.functions import clock
from footfall.sources.warehouse import Warehouse
from footfall.streaming.job import Follower

DEFAULT_ALLOWED_LATENESS = timedelta(seconds=30)


class TimedFollower(Follower):
    """An event consumer that finalizes output as its watermark advances and never retracts it.

    The watermark passes a timestamp once an event more than ``lateness`` newer arrives, or once the wall clock is more
    than ``lateness`` plus ``patience`` ahead of it. Historical events and future-dated events from camera clock skew do
    not advance the watermark. Late events are never dropped, but affect only subsequent output. Nothing is written for
    timestamps after ``until``.
    """

    is_timed = True

    def __init__(
        self,
        warehouse: Warehouse,
        consumers: Sequence[Follower] = (),
        lateness: timedelta = timedelta(0),
        patience: timedelta = DEFAULT_ALLOWED_LATENESS,
        until: datetime | None = None,
    ):
        super().__init__(warehouse, consumers)
        self.lateness, self.patience = lateness, patience
        self.until_us = clock.to_micros(until) if until else clock.LATEST

    def finish(self) -> None:
        """Advance the watermark past ``until``, if set."""
        if self.until_us < clock.LATEST:
            self.has_ended = True
            self._finish(self.stream())

    def outside_clock_us(self) -> int:
        """Return the synthetic event time, in microseconds, that advances the watermark even when input is idle."""
        if self.has_ended:
            return self.until_us + clock.to_micros(self.lateness) + clock.SECOND
        return (
            clock.to_micros(now) - clock.to_micros(self.patience)
            if (now := self.now())
            else clock.EARLIEST
        )
