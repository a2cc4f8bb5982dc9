"""Tests for query plan properties that determine scalability on large tables."""

from __future__ import annotations

import re

import pytest

from footfall.jobs.rollups import compute_hourly_metrics
from footfall.operators import footage, hourly, live, ordered, proximity, visits, walks
from footfall.plans import named_queries
from footfall.plans.defaults import ROLLUP_HOUR
from footfall.sources.tables import TRACKS, ZONES, Table
from footfall.sources.warehouse import Warehouse
from tests.compare import assert_results_equal

QUERIES = named_queries()

# Queries that compile to a single end-to-end plan, which can be inspected without executing it.
SINGLE_PLAN_QUERIES = [
    *(
        name
        for name, query in QUERIES.items()
        if query.__module__.endswith(("audits", "trends"))
    ),
    "alert_episodes",
    "crowd_clusters",
    "debounced_visits",
    "frame_headcounts",
    "frozen_camera_runs",
    "events_to_weekly_summary",
    "hourly_occupancy_without_ghosts",
    "occupancy_forecast",
    "occupancy_threshold_sweep",
    "polygon_audit",
    "position_heatmap",
    "site_peak_occupancy",
    "snapshot_change_feed",
    "track_paths",
    "zone_flows",
]
WRITING_JOBS = [
    "config_sync",
    "frame_queue_decode",
    "zone_transitions",
    "detections_ingest",
    "live_snapshot",
    "threshold_alerts_replay",
    "hourly_rollup_upsert",
    "weekly_report",
]


@pytest.fixture
def explain(capsys, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_query_plan_has_no_cross_join_broadcast_single_partition_or_python_udf(
    spark, tiny_dir, explain, name
):
    plan = explain(QUERIES[name](spark, tiny_dir))
    assert not re.findall("Cartesian|Broadcast|SinglePartition|BatchEvalPython", plan)


def test_live_occupancy_pushes_down_time_filter_and_prunes_columns(
    spark, tiny_dir, explain
):
    (scan,) = re.findall(
        r"FileScan.*zone_events.*", explain(QUERIES["live_occupancy"](spark, tiny_dir))
    )
    assert "GreaterThan(ts," in scan
    assert scan.endswith(
        "struct<id:bigint,zone_id:bigint,track_id:bigint,event:string,ts:timestamp>"
    )


def test_rollup_pushes_down_hour_filter_to_every_event_scan(spark, tiny_dir, explain):
    warehouse = Warehouse.scratch(spark, tiny_dir)
    hours = hourly.hours_between(ROLLUP_HOUR, ROLLUP_HOUR)
    for _ in range(2):
        plan = explain(
            compute_hourly_metrics(
                warehouse, hourly.uniform_spans(warehouse.read(ZONES), hours), hours
            )
        )
    scans = re.findall(r"FileScan.*zone_events.*", plan)
    assert scans
    assert all(
        "GreaterThanOrEqual(ts," in scan and "LessThan(ts," in scan for scan in scans
    )


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_write_plans_have_no_cross_join_broadcast_or_single_partition(
    spark, tiny_dir, explain, monkeypatch, name
):
    plans, original_writer = [], Table.writer

    def spy_writer(table, df, *args):
        plans.append(explain(df))
        return original_writer(table, df, *args)

    monkeypatch.setattr(Table, "writer", spy_writer)
    QUERIES[name](spark, tiny_dir)
    assert plans
    assert not re.findall(
        "Cartesian|Broadcast|SinglePartition|BatchEvalPython", "".join(plans)
    )


def test_table_referenced_twice_is_scanned_once(spark, tiny_dir, explain):
    sightings_df = footage.sightings(TRACKS.read_export(spark, tiny_dir))
    for table, df in (
        (
            "tracks",
            proximity.find_close_pairs(
                sightings_df, footage.FRAME_KEY, "track_id", 40.0
            ).filter("hour(frame_ts) >= a % 2"),
        ),
        ("tracks", QUERIES["position_heatmap"](spark, tiny_dir)),
        ("zone_events", QUERIES["site_peak_occupancy"](spark, tiny_dir)),
    ):
        df.collect()
        assert len(re.findall(rf"FileScan.*{table}\.parquet", explain(df))) == 1


@pytest.mark.parametrize(
    "operator",
    [
        visits.pair_events,
        live.occupancy_timeline,
        lambda events: visits.debounce(visits.complete_visits(events)),
        lambda events: hourly.relative_hourly_stats(hourly.occupancy_deltas(events)),
        lambda boxes: walks.track_paths(boxes.filter("id % 2 = 0")),
    ],
    ids=["visits", "timeline", "stays", "hours", "paths"],
)
def test_skewed_track_is_distributed_across_partitions(spark, settings, operator):
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    single_track_df = spark.range(200_000).selectExpr(
        "id",
        *(f"1L AS {name}" for name in ("zone_id", "camera_id", "track_id", "box_no")),
        *(f"1D AS {name}" for name in ("x1", "y1", "x2", "y2", "dwell_seconds")),
        *(f"timestamp_seconds(id * 3) AS {name}" for name in ("ts", "frame_ts")),
        "IF(id % 2 = 0, 'enter', 'exit') AS event",
    )
    result = operator(single_track_df)
    # Hash every column so that column pruning cannot remove the steps that compute them.
    partition_counts = (
        result.selectExpr("spark_partition_id() AS task", "hash(*)")
        .toArrow()["task"]
        .value_counts()
    )
    partition_sizes = partition_counts.field("counts").to_pylist()
    assert len(partition_sizes) > 24
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(
    "operator", [visits.pair_events, visits.enters_with_next_event]
)
def test_duplicate_events_are_preserved_and_distributed_across_partitions(
    spark, settings, operator
):
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    settings({ordered.ID_BLOCK_BITS: 8})
    constant_exprs = (
        "1L AS zone_id",
        "1L AS track_id",
        "timestamp_seconds(0) AS ts",
        "'enter' AS event",
        "1D AS dwell_seconds",
    )
    result = operator(spark.range(60_000).selectExpr("id", *constant_exprs))
    partition_counts = (
        result.selectExpr("spark_partition_id() AS task", "hash(*)")
        .toArrow()["task"]
        .value_counts()
    )
    partition_sizes = partition_counts.field("counts").to_pylist()
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < sum(partition_sizes) / 10


@pytest.mark.parametrize(
    "name",
    ["box_retracking", "crowd_clusters", "hotspot_regions", "queue_to_hourly_refresh"],
)
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, tiny_dir, name
):
    result = QUERIES[name](spark, tiny_dir)
    expected = result.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_results_equal(result, expected)
