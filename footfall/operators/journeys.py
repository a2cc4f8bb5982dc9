"""Metrics derived from visits: zone transitions, expected remaining stay and peak site occupancy."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.operators.ordered import event_slice, running_level, with_lag_lead
from footfall.operators.sites import SITE_KEY, zone_cameras
from footfall.session import materialize, materialize_and_reset_stats

MOVE_GAP = timedelta(seconds=60)
STEPS_PER_TASK = 1_000_000


def count_zone_transitions(
    visits: DataFrame, zones: DataFrame, max_gap: timedelta = MOVE_GAP
) -> DataFrame:
    """Count visits by camera, ``zone_id`` and destination ``next_zone_id`` (null if there is no transition).

    A transition occurs when the track's next visit on the same camera starts at most ``max_gap`` after the
    current one ends. ``stay_us`` sums the visit durations and ``gap_us`` the gaps after them.
    """
    with_next_visit = with_lag_lead(
        visits.join(zone_cameras(zones), "zone_id"),
        ["track_id", "camera_id"],
        ["enter_ts", "enter_id"],
        event_slice(visits, "unix_micros(enter_ts)"),
        following={"next_zone_id": "zone_id", "next_enter_ts": "enter_ts"},
    )
    gap_us = clock.micros_between("exit_ts", "next_enter_ts")
    return with_next_visit.groupBy(
        *to_columns(
            "camera_id",
            "zone_id",
            f"IF({gap_us} <= {clock.to_micros(max_gap)}, next_zone_id, NULL) AS next_zone_id",
        )
    ).agg(
        *to_columns(
            "count(*) AS visits",
            f"sum(double({clock.micros_between('enter_ts', 'exit_ts')})) AS stay_us",
            f"sum(double(greatest({gap_us}, 0))) AS gap_us",
        )
    )


def zone_flows(
    visits: DataFrame, zones: DataFrame, max_gap: timedelta = MOVE_GAP
) -> DataFrame:
    """Count transitions per ordered pair of distinct zones, with their share of the source's outflow and mean gap."""
    return (
        count_zone_transitions(visits, zones, max_gap)
        .where("next_zone_id != zone_id")
        .selectExpr(
            "zone_id AS from_zone_id",
            "next_zone_id AS to_zone_id",
            "visits AS moves",
            "visits / sum(visits) OVER (PARTITION BY zone_id) AS share",
            "gap_us / (visits * 1e6D) AS avg_gap_seconds",
        )
    )


def expected_stay(
    visits: DataFrame, zones: DataFrame, max_zones_per_task: int = 4096
) -> DataFrame:
    """Estimate the total time someone entering a zone will spend in its camera's zones, from observed transitions.

    Solves ``E = mean stay + P E`` for each camera, where P is the transition probability matrix.
    Cameras with up to ``max_zones_per_task`` zones are solved directly, larger ones iteratively in Spark.
    """
    transitions = materialize(count_zone_transitions(visits, zones))
    large_cameras = (
        transitions.groupBy("camera_id")
        .agg(*to_columns("count(DISTINCT zone_id) AS zones", "count(*) AS steps"))
        .where(f"zones > {max_zones_per_task} OR steps > {STEPS_PER_TASK}")
    )
    if large_cameras.isEmpty():
        return _solve_directly(transitions)
    return _solve_directly(
        transitions.join(large_cameras, "camera_id", "left_anti")
    ).unionByName(
        _solve_by_iteration(transitions.join(large_cameras, "camera_id", "left_semi"))
    )


def _solve_directly(transitions: DataFrame) -> DataFrame:
    def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = []
            for (
                sources,
                targets,
                visit_counts,
                transition_counts,
                stay_us,
            ) in batch.itertuples(index=False):
                zone_ids, row_indices = np.unique(sources, return_inverse=True)
                total_visits = np.bincount(row_indices, visit_counts)
                total_seconds = np.bincount(row_indices, stay_us) / 1e6
                coefficients = np.diag(total_visits)
                np.subtract.at(
                    coefficients,
                    (row_indices, np.searchsorted(zone_ids, targets)),
                    transition_counts,
                )
                expected_seconds = np.maximum(
                    np.linalg.solve(coefficients, total_seconds),
                    total_seconds / total_visits,
                )
                results += zip(
                    zone_ids,
                    total_visits.astype(np.int64),
                    total_seconds / total_visits,
                    expected_seconds,
                    strict=True,
                )
            yield pd.DataFrame(
                results,
                columns=["zone_id", "visits", "mean_stay_seconds", "expected_seconds"],
            )

    transition_struct = """struct(zone_id, coalesce(next_zone_id, zone_id) AS target, visits,
        IF(next_zone_id IS NULL, 0, visits) AS moves, stay_us)"""
    return (
        transitions.groupBy("camera_id")
        .agg(*to_columns(f"sort_array(collect_list({transition_struct})) AS s"))
        .selectExpr("s.zone_id", "s.target", "s.visits", "s.moves", "s.stay_us")
        .mapInPandas(
            solve_batches,
            "zone_id long, visits long, mean_stay_seconds double, expected_seconds double",
        )
    )


def _solve_by_iteration(transitions: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Sum the time spent after 0, 1, 2... zone changes, until the probability of continuing is at most ``tolerance``."""
    zone_totals = materialize(
        transitions.groupBy("zone_id").agg(
            *to_columns(
                "sum(visits) AS visits",
                "sum(stay_us) / 1e6D AS seconds",
                "sum(IF(next_zone_id <=> zone_id, 0, visits)) AS departures",
            )
        )
    )
    transition_probs = materialize(
        transitions.where("next_zone_id != zone_id")
        .join(zone_totals.selectExpr("zone_id", "departures"), "zone_id")
        .selectExpr("zone_id", "next_zone_id", "visits / departures AS share")
    )
    time_in_zone = zone_totals.selectExpr(
        "zone_id", "seconds / departures AS expected", "0D AS walking"
    )
    state = time_in_zone.selectExpr("zone_id", "expected", "1D AS walking")
    while not state.where(f"walking > {tolerance}D").isEmpty():
        next_zone_state = transition_probs.join(
            state.withColumnRenamed("zone_id", "next_zone_id"), "next_zone_id"
        )
        state = materialize_and_reset_stats(
            time_in_zone.union(
                next_zone_state.selectExpr(
                    "zone_id", "share * expected", "share * walking"
                )
            )
            .groupBy("zone_id")
            .agg(*to_columns("sum(expected) AS expected", "sum(walking) AS walking"))
        )
    return zone_totals.join(state, "zone_id").selectExpr(
        "zone_id",
        "visits",
        "seconds / visits AS mean_stay_seconds",
        "expected AS expected_seconds",
    )


def site_peaks(visits: DataFrame, zones: DataFrame, cameras: DataFrame) -> DataFrame:
    """Compute peak occupancy and its time per site and local date. A person in overlapping zones is counted once.

    A first sweep-line pass finds when each person is in at least one zone, and a second sums the people per site.
    """
    zone_deltas = (
        visits.where("exit_ts > enter_ts")
        .join(zone_cameras(zones), "zone_id")
        .selectExpr(
            "track_id",
            "camera_id",
            "stack(2, unix_micros(enter_ts), 1L, 1L, unix_micros(exit_ts), -1L, 0L) AS (us, net, starts)",
        )
    )
    site_deltas = (
        running_level(zone_deltas, ["track_id", "camera_id"], "starts")
        .selectExpr(
            "camera_id",
            "us",
            "bigint(level > 0) - bigint(level - net > 0) AS net",
            "starts",
        )
        .where("net != 0 OR starts > 0")
        .join(cameras.selectExpr("id AS camera_id", *SITE_KEY), "camera_id")
    )
    return (
        running_level(site_deltas, SITE_KEY, "starts")
        .where("starts > 0")
        .groupBy(
            *to_columns(
                *SITE_KEY, f"{clock.local_date('timestamp_micros(us)')} AS local_date"
            )
        )
        .agg(
            *to_columns(
                "sum(starts) AS visits",
                "max(level) AS peak_people",
                "timestamp_micros(min(struct(-level, us)).us) AS peak_ts",
            )
        )
    )
