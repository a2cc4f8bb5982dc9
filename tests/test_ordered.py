"""Tests that time-sliced operators match a single window partitioned by key, regardless of slice length."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from footfall.operators import ordered
from tests.compare import assert_results_equal, rows
from tests.compare import sort_nulls_first as in_order

FULL_KEY_WINDOW = "OVER (PARTITION BY k ORDER BY us, id)"


@pytest.fixture(params=[1, 5, 1000])
def series(request, spark, settings):
    settings({ordered.EVENT_SLICE_SECONDS: request.param})
    rng = random.Random(request.param)
    values = [
        (
            rng.choice([1, 1, 1, 2, None]),
            rng.randint(-40, 40) * 500_000,
            n,
            rng.choice([1, 1, 1, -1, None]),
        )
        for n in range(400)
    ]
    return spark.createDataFrame(values, "k long, us long, id long, v long")


def test_lag_lead_matches_full_window(series):
    actual_df = ordered.with_lag_lead(
        series,
        ["k"],
        ["us", "id"],
        ordered.event_slice(series, "us"),
        previous={"a": "v"},
        following={"b": "v"},
    )
    assert_results_equal(
        actual_df,
        series.selectExpr(
            "*", f"lag(v) {FULL_KEY_WINDOW} AS a", f"lead(v) {FULL_KEY_WINDOW} AS b"
        ),
    )


def test_lag_lead_with_tied_timestamps_subpartitioned_by_id(series, settings):
    settings({ordered.ID_BLOCK_BITS: 6})
    tied_df = series.selectExpr(
        "k", "IF(id % 2 = 0, id % 3 * 1000000, us) AS us", "id - 200 AS id"
    )
    time_slice = ordered.event_slice(tied_df, "us")
    subpartition = ordered.event_subpartition(tied_df, "us")
    actual_df = ordered.with_lag_lead(
        tied_df,
        ["k"],
        ["us", "id"],
        time_slice,
        previous={"a": "id"},
        following={"b": "id"},
        part=subpartition,
    )
    assert_results_equal(
        actual_df,
        tied_df.selectExpr(
            "*", f"lag(id) {FULL_KEY_WINDOW} AS a", f"lead(id) {FULL_KEY_WINDOW} AS b"
        ),
    )


def test_merge_runs_groups_consecutive_equal_values(series):
    runs_df = ordered.merge_runs(
        series.selectExpr("*", "1L AS length"),
        ["k"],
        ["us", "id"],
        ordered.event_slice(series, "us"),
        remember=["v"],
        continues="previous_v <=> v",
        totals={
            "us": "min(us)",
            "id": "min(IF(continued, NULL, id))",
            "v": "min(v)",
            "length": "sum(length)",
        },
    )
    expected = [
        list(run) for _, run in groupby(rows(series), lambda row: (row[0], row[3]))
    ]
    assert rows(runs_df) == in_order((*run[0], len(run)) for run in expected)


def test_running_level_matches_cumulative_sum(series):
    deltas_df = series.selectExpr("k", "us", "coalesce(v, 0) AS net")
    window = "OVER (PARTITION BY k ORDER BY us)"
    expected_df = deltas_df.groupBy("k", "us").sum("net").toDF("k", "us", "net")
    expected_df = expected_df.selectExpr(
        "*", f"sum(net) {window} AS level", f"lead(us) {window} AS next_us"
    )
    assert_results_equal(ordered.running_level(deltas_df, ["k"]), expected_df)


def test_preceding_max_with_sort_keys_spanning_64_bit_range(series):
    sparse_df = series.filter("k IS NOT NULL").selectExpr(
        "k", "shiftright(xxhash64(id), int(id % 40)) AS place", "us"
    )
    expected_df = sparse_df.selectExpr(
        "*",
        f"max(us) {ordered.over(['k'], ['place'], ordered.ROWS_BEFORE_CURRENT)} AS most",
    )
    assert_results_equal(
        ordered.with_preceding_max(sparse_df, ["k"], "place", "us", "most"), expected_df
    )


def test_row_numbers_across_partitions(series, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keyed_df = series.filter("k IS NOT NULL")
    expected_df = keyed_df.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY k ORDER BY v NULLS LAST, id)) AS n"
    )
    assert_results_equal(
        ordered.with_row_numbers(keyed_df, ["v", "id"], "n", keys=["k"]), expected_df
    )
