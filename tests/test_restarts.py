"""Test that streaming jobs restart after batch failures and config changes without data loss or duplicates."""

from __future__ import annotations

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.sources.tables import DETECTIONS_RAW, ZONE_EVENTS, ZONES
from footfall.streaming import feeds, restarts
from footfall.streaming.aggregates import MINUTE_STATS, MinuteStats
from footfall.streaming.events import DetectionIngest
from footfall.streaming.ghosts import GHOST_EXPIRIES, GhostExpiries
from tests import made_up
from tests.compare import rows
from tests.made_up import at, make_detection, event, make_dataframe, queue, zone


@contextmanager
def running(spark, run, *arguments, **options):
    """Run a job in a background thread and yield a function that polls for a condition while the job is running."""

    def wait_until(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(run, *arguments, **options)
        try:
            yield wait_until
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.2)
            future.result()


def simulate_start_times(
    monkeypatch, outcomes: list[str], max_retries: int
) -> list[float]:
    """Simulate one query attempt per outcome and return the start times, in seconds on a fake clock."""
    sleep_durations, start_times = [], []

    def get_outcome() -> str:
        return outcomes[len(start_times) - 1]

    def await_termination(_) -> bool:
        if get_outcome() != "stopped":
            raise StreamingQueryException(get_outcome())
        return True

    def start_query():
        start_times.append(sum(sleep_durations))
        if get_outcome() == "cannot start":
            raise OSError(get_outcome())
        progress = {} if get_outcome() == "fails later" else None
        return SimpleNamespace(
            awaitTermination=await_termination, lastProgress=progress, stop=lambda: None
        )

    monkeypatch.setattr(
        restarts,
        "time",
        SimpleNamespace(
            sleep=sleep_durations.append, monotonic=lambda: sum(sleep_durations)
        ),
    )
    restarts.supervise_services(
        [
            restarts.Service(
                "job", start_query, lambda: get_outcome() == "outdated", max_retries
            )
        ]
    )
    return start_times


def test_query_and_startup_failures_back_off_exponentially_up_to_one_minute(
    monkeypatch,
):
    outcomes = ["fails", "cannot start"] * 4 + ["stopped"]
    assert simulate_start_times(monkeypatch, outcomes, 8) == [
        0,
        1,
        3,
        7,
        15,
        31,
        63,
        123,
        183,
    ]


def test_only_consecutive_failures_exhaust_retries(monkeypatch):
    assert simulate_start_times(
        monkeypatch, ["fails", "fails later", "outdated", "stopped"], 1
    ) == [0, 1, 2, 2]
    with pytest.raises(StreamingQueryException):
        simulate_start_times(monkeypatch, ["fails", "fails", "stopped"], 1)


def test_initial_startup_failure_is_not_retried(monkeypatch):
    with pytest.raises(OSError, match="cannot start"):
        simulate_start_times(monkeypatch, ["cannot start", "stopped"], 5)


def test_failing_consumer_does_not_block_ingest_and_counts_events_exactly_once(
    spark, stocked, tmp_path
):
    (input_dir := tmp_path / "inbox").mkdir()
    warehouse = stocked(zone_events=[event("enter", at())])
    has_failed = threading.Event()
    fault_cleared = threading.Event()

    class FailingMinuteStats(MinuteStats):
        trigger_period = timedelta(seconds=1)

        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            if not fault_cleared.is_set():
                has_failed.set()
                raise OSError("A failure made up for the test")

    stream = feeds.watch_folder(spark, input_dir, DETECTIONS_RAW.schema)
    with running(
        spark,
        DetectionIngest(warehouse, [FailingMinuteStats(warehouse)]).run,
        stream,
        retries=9,
    ) as wait_until:
        wait_until(has_failed.is_set)
        pq.write_table(
            made_up.arrow(DETECTIONS_RAW, queue(make_detection())),
            tmp_path / "0.parquet",
        )
        (tmp_path / "0.parquet").rename(input_dir / "0.parquet")
        wait_until(lambda: warehouse.folder.last("zone_events/batch=*"))
        fault_cleared.set()
        wait_until(
            lambda: warehouse.folder.exists(
                "_streams/minute_stats/checkpoint/commits/1"
            )
        )
    assert rows(warehouse.read(MINUTE_STATS), "sum(events)") == [(2,)]


def test_running_expiry_job_picks_up_new_zones_and_timeouts(spark, stocked, settings):
    settings({"spark.sql.shuffle.partitions": 2})
    warehouse = stocked(
        zones=[zone(1, ghost_timeout_minutes=5)], zone_events=[event("enter", at(), 1)]
    )
    with running(
        spark, GhostExpiries(warehouse).run, timedelta(seconds=1)
    ) as wait_until:
        wait_until(
            lambda: warehouse.folder.exists(
                "_streams/ghost_expiries/checkpoint/commits/0"
            )
        )
        zones = [zone(1, ghost_timeout_minutes=7), zone(2, ghost_timeout_minutes=9)]
        warehouse.replace({ZONES: make_dataframe(spark, ZONES, zones)})
        enter_events = [event("enter", at(days=1), 2, zone_id) for zone_id in (1, 2)]
        warehouse.append(ZONE_EVENTS, make_dataframe(spark, ZONE_EVENTS, enter_events))
        wait_until(
            lambda: len(warehouse.folder.matching("ghost_expiries/*/batch=*")) == 2
        )
    expected = [
        (1, 1, at(minutes=5)),
        (1, 2, at(days=1, minutes=7)),
        (2, 2, at(days=1, minutes=9)),
    ]
    assert (
        rows(warehouse.read(GHOST_EXPIRIES), "zone_id", "track_id", "expired_ts")
        == expected
    )
