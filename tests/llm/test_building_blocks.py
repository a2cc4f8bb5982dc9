"""Tests that connected components, tiling and lookup joins stay correct and well distributed on skewed data."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from footfall.llm.components import find_component_roots
from footfall.llm.runtime import skew_safe_join
from footfall.llm.tiles import assign_tiles
from tests.compare import sort_nulls_first, rows


def test_resolves_chain_and_star_components_spanning_multiple_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "a long, b long"), links_in_memory=30
    )
    expected = [(node, -100) for node in range(-99, 100)] + [
        (node, 1000) for node in (*range(1001, 1100), 2000)
    ]
    assert rows(roots_df) == sort_nulls_first(expected)


def test_splits_oversized_cell_into_bounded_tiles_covering_each_pair_once(spark):
    members_df = spark.range(300).selectExpr(
        "id AS node", "0 AS cell", "id < 120 AS at_home"
    )
    agg_exprs = (
        F.expr(f"collect_list(IF({role}, node, NULL))")
        for role in ("indexed", "probing")
    )
    tiles = assign_tiles(members_df, 40).groupBy("tile").agg(*agg_exprs).collect()
    assert max(len(side) for _, *sides in tiles for side in sides) < 60
    pairs = sorted(
        (a, b) for _, indexed, probing in tiles for a in indexed for b in probing
    )
    assert pairs == [(a, b) for a in range(120) for b in range(300)]


def test_skew_join_splits_hot_key_when_lookup_is_an_aggregate(spark, settings, capsys):
    conf_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": -1}
        | {f"spark.sql.adaptive.{name}": "8k" for name in conf_keys}
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, id, 1) AS key"
    )
    joined_df = skew_safe_join(
        skewed_df, F.col("key"), skewed_df.groupBy("key").count()
    )
    assert Counter(joined_df.toArrow()["count"].to_pylist()) == {
        1: 6_000,
        54_000: 54_000,
    }
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
