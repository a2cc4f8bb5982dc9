"""Supervise and restart streaming queries. Spark retries failed tasks, but a failed batch terminates its query."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

FIRST_PAUSE_SECONDS, LONGEST_PAUSE_SECONDS = 1, 60

_POLL_SECONDS = 1

_log = logging.getLogger(__name__)


class Service:
    """A supervised query that restarts from its checkpoint, rerunning the interrupted batch.

    Failures are retried up to ``retries`` consecutive times with exponential backoff. A query that terminated because
    its plan ``is_outdated`` restarts immediately without using a retry.
    """

    def __init__(
        self,
        name: str,
        start: Callable[[], StreamingQuery],
        is_outdated: Callable[[], bool],
        retries: int,
    ):
        self._name = name
        self._start = start
        self._is_outdated = is_outdated
        self._retries = retries
        self._query: StreamingQuery | None = None
        self._failures, self._due = 0, 0.0

    def start(self) -> None:
        self._query = self._start()

    def stop(self) -> None:
        if self._query is not None:
            self._query.stop()

    def was_stopped(self) -> bool:
        """Watch the query for a moment, or start it if its pause is over. Raises the failure after the last retry."""
        if self._query is None:
            time.sleep(min(max(self._due - time.monotonic(), 0), _POLL_SECONDS))
            if time.monotonic() >= self._due:
                self._start_again()
            return False
        try:
            return self._query.awaitTermination(_POLL_SECONDS)
        except StreamingQueryException as error:
            failed_query, self._query = self._query, None
            if failed_query.lastProgress is not None:
                self._failures = 0
            if self._is_outdated():
                _log.info("Starting %s again with the new configuration", self._name)
            else:
                self._pause_after(error)
            return False

    def _start_again(self) -> None:
        # The original failure, such as an unavailable file system, may also prevent the restart.
        try:
            self.start()
        except Exception as error:
            self._pause_after(error)

    def _pause_after(self, error: Exception) -> None:
        if self._failures >= self._retries:
            raise error
        backoff = min(FIRST_PAUSE_SECONDS * 2**self._failures, LONGEST_PAUSE_SECONDS)
        self._failures, self._due = self._failures + 1, time.monotonic() + backoff
        _log.warning(
            "%s failed; retry %d of %d in %g s: %s",
            self._name,
            self._failures,
            self._retries,
            backoff,
            error,
        )


def supervise_services(services: Sequence[Service]) -> None:
    """Run all services until one is stopped or exhausts its retries. The others keep running while one backs off."""
    with ExitStack() as stack:
        for service in services:
            service.start()
            stack.callback(service.stop)
        while not any(service.was_stopped() for service in services):
            pass
