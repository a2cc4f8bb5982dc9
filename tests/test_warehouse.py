"""Warehouse writes are atomic and idempotent, never modify the export, and are readable by any Spark reader."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from footfall import Warehouse
from footfall.functions import clock
from footfall.sources.tables import CAMERAS, HOURLY_METRICS, TENANTS, ZONE_EVENTS
from tests.compare import rows
from tests.made_up import at, camera, event, make_dataframe, make_hourly_row


def tenants(spark, *ids):
    return make_dataframe(spark, TENANTS, [dict(id=tenant_id) for tenant_id in ids])


def inject_failure(df):
    return df.repartition(2).filter(f"raise_error(string({df.columns[0]})) IS NULL")


def test_failed_replace_rolls_back_all_tables_and_leaves_no_partial_output(
    spark, stocked
):
    warehouse = stocked(tenants=[dict(id=1)])
    with pytest.raises(PySparkException):
        warehouse.replace(
            {
                TENANTS: tenants(spark, 2),
                CAMERAS: inject_failure(make_dataframe(spark, CAMERAS, [camera()])),
            }
        )
    assert rows(warehouse.read(TENANTS), "id") == [(1,)]
    assert warehouse.folder.matching("*/*/tenants") == []


def test_reads_are_snapshot_isolated(spark, stocked):
    warehouse = stocked()
    snapshots = []
    for tenant_id in range(3):
        warehouse.replace({TENANTS: tenants(spark, tenant_id)})
        snapshots.append(warehouse.read(TENANTS))
    assert [rows(snapshot, "id") for snapshot in snapshots] == [[(0,)], [(1,)], [(2,)]]


def test_run_deletes_only_its_own_old_versions(spark, stocked):
    first_run = stocked()
    first_run.replace({TENANTS: tenants(spark, 0)}, keep=1)
    second_run = Warehouse(spark, first_run.folder.root)
    for tenant_id in (1, 2):
        second_run.replace({TENANTS: tenants(spark, tenant_id)}, keep=1)
    second_run.folder.discard("config")
    assert [name[-1] for name in second_run.folder.matching("config/*")] == ["0", "2"]


def test_reopened_warehouse_resolves_export_and_latest_table_versions(spark, stocked):
    warehouse = stocked(tenants=[dict(id=1)], hourly_metrics=[make_hourly_row(at())])
    warehouse.replace({TENANTS: tenants(spark, 2)})
    warehouse.replace({CAMERAS: make_dataframe(spark, CAMERAS, [camera()])})
    reopened = Warehouse(spark, warehouse.folder.root)
    assert rows(reopened.read(TENANTS), "id") == [(2,)]
    assert reopened.read(HOURLY_METRICS).count() == 1


def test_upsert_rewrites_only_affected_partitions(spark, stocked):
    warehouse = stocked(
        hourly_metrics=[
            make_hourly_row(at(days=-1)),
            make_hourly_row(at()),
            make_hourly_row(at(), 2),
        ]
    )
    warehouse.upsert(
        HOURLY_METRICS,
        make_dataframe(spark, HOURLY_METRICS, [make_hourly_row(at(days=1))]),
    )
    unaffected_files = warehouse.folder.matching("hourly_metrics/*/part-*")
    for entries in (7, 8):
        updates = [
            make_hourly_row(at(hours=hours), total_entries=entries) for hours in (0, 1)
        ]
        warehouse.upsert(HOURLY_METRICS, make_dataframe(spark, HOURLY_METRICS, updates))
    actual = rows(
        warehouse.read(HOURLY_METRICS), "hour_utc", "zone_id", "total_entries"
    )
    assert actual == [
        (at(days=-1), 1, 3),
        (at(), 1, 8),
        (at(), 2, 3),
        (at(hours=1), 1, 8),
        (at(days=1), 1, 3),
    ]
    assert warehouse.folder.matching("hourly_metrics/*/part-*")[1:] == unaffected_files
    parquet_df = spark.read.parquet(warehouse.folder.path("hourly_metrics"))
    assert rows(parquet_df, "hour_utc", "zone_id", "total_entries") == actual[1:]


def test_failed_overwrite_preserves_existing_rows(spark, stocked):
    warehouse = stocked()
    existing_df = make_dataframe(spark, HOURLY_METRICS, [make_hourly_row(at())])
    warehouse.upsert(HOURLY_METRICS, existing_df)
    with pytest.raises(PySparkException):
        warehouse.overwrite(HOURLY_METRICS, inject_failure(existing_df))
    assert rows(warehouse.read(HOURLY_METRICS)) == rows(existing_df)
    with pytest.raises(ValueError, match="no partitions"):
        warehouse.overwrite(TENANTS, tenants(spark, 1))


def test_concurrent_appends_write_to_separate_batch_directories(spark, stocked):
    warehouse = stocked()
    with warehouse.folder.staging() as staging_dir:
        warehouse.write_to(
            staging_dir,
            {ZONE_EVENTS: make_dataframe(spark, ZONE_EVENTS, [event("enter", at())])},
        )
        concurrent_df = make_dataframe(
            spark, ZONE_EVENTS, [event("enter", at(hours=n)) for n in range(5)]
        )
        Warehouse(spark, warehouse.folder.root).append(ZONE_EVENTS, concurrent_df)
        assert warehouse.read(ZONE_EVENTS).count() == 5
        for _ in range(2):
            warehouse.publish(ZONE_EVENTS, staging_dir, "slow")
    assert spark.read.parquet(warehouse.folder.path("zone_events")).count() == 6
    assert warehouse.folder.matching("*/batch=slow/*/*") == [
        "zone_events/batch=slow/event_date=2025-03-08/event_hour=12"
    ]


def test_contiguous_hourly_partitions_merge_into_single_range_predicate():
    partitions = [
        f"event_date={at(days=day).date()}/event_hour={hour}"
        for day in range(365)
        for hour in range(24)
    ]
    start, end = (clock.timestamp_literal(at(days=day, hours=-12)) for day in (0, 365))
    assert ZONE_EVENTS.is_in(partitions) == f"(ts >= {start} AND ts < {end})"


def test_scratch_warehouse_uses_session_checkpoint_dir(spark):
    root = Warehouse.scratch(spark).folder.root
    assert root.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
