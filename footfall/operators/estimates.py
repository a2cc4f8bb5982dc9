"""Approximate quantiles and distinct counts using mergeable sketches, whose size does not grow with the group."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.operators.visits import IS_TIMED_EXIT, STAY_SECONDS, ghost_timeouts

# An approximate quantile is an actual value from the group, with a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000
# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
DISTINCT_LOG_REGISTERS = 15


def dwell_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of reported dwell time per zone, plus an all-zones row with a null ``zone_id``."""
    return (
        events.filter(f"{IS_TIMED_EXIT} AND zone_id IS NOT NULL")
        .rollup("zone_id")
        .agg(
            *to_columns(
                "count(*) AS exits",
                f"percentile_approx(dwell_seconds, array(0.5D, 0.9D, 0.99D), {QUANTILE_ACCURACY}) AS quantiles",
            )
        )
        .selectExpr(
            "zone_id",
            "exits",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def estimate_distinct_tracks(events: DataFrame) -> DataFrame:
    """Count entries and estimate distinct tracks per tenant and local date, plus a tenant total with a null date."""
    return (
        events.filter(
            "event = 'enter' AND camera_id IS NOT NULL AND track_id IS NOT NULL"
        )
        .groupBy(*to_columns("tenant_id", f"{clock.local_date('ts')} AS local_date"))
        .agg(
            *to_columns(
                "count(*) AS entries",
                f"hll_sketch_agg(xxhash64(camera_id, track_id), {DISTINCT_LOG_REGISTERS}) AS sketch",
            )
        )
        .groupingSets(
            [["tenant_id", "local_date"], ["tenant_id"]], "tenant_id", "local_date"
        )
        .agg(
            *to_columns(
                "sum(entries) AS entries",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_tracks",
            )
        )
    )


def suggest_ghost_timeouts(visits: DataFrame, zones: DataFrame) -> DataFrame:
    """Suggest a timeout per zone that covers 99% of its visits, and count the visits that exceed the current one."""
    return (
        visits.join(ghost_timeouts(zones), "zone_id")
        .groupBy("zone_id")
        .agg(
            *to_columns(
                "count(*) AS visits",
                f"sum(bigint({clock.micros_between('enter_ts', 'exit_ts')} > timeout_us)) AS cut_short",
                f"percentile_approx({STAY_SECONDS}, 0.99D, {QUANTILE_ACCURACY}) AS p99_seconds",
            )
        )
        .selectExpr("*", "greatest(ceil(p99_seconds / 60), 1) AS suggested_minutes")
    )
