"""Test that larger inputs increase the number of tasks rather than the size of each task."""

from __future__ import annotations

from footfall.functions import to_columns
from footfall.operators.ordered import running_level


def test_running_level_on_large_input_is_not_coalesced_into_one_partition(
    spark, settings
):
    # Make AQE coalesce partitions as it would when the input is large relative to the cluster.
    settings({"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"})
    # Use hash values so that compression cannot shrink the shuffle data to a negligible size.
    count_exprs = ("xxhash64(id) AS starts", "xxhash64(id, 1) AS ends")
    deltas_df = spark.range(1_500_000).selectExpr(
        "1L AS site", "id * 1000000 AS us", "1L AS net", *count_exprs
    )
    levels_df = running_level(deltas_df, ["site"], "starts", "ends").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    agg_exprs = to_columns(
        "count(*) AS size", "max(level) AS level", "max(starts ^ ends)"
    )
    partition_stats = levels_df.groupBy("task").agg(*agg_exprs).collect()
    assert max(row.level for row in partition_stats) == 1_500_000
    assert max(row.size for row in partition_stats) < 1_000_000
