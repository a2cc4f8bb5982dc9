"""Connected components for graphs of any size and shape, given as edges between integer node IDs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.runtime import skew_safe_join, prepare_workers
from footfall.session import materialize_and_reset_stats

MAX_EDGES_IN_MEMORY = 1_000_000


def merge(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each ``src[i]`` with ``dst[i]`` and return the updated ``roots`` (the lowest index in each component)."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label ``nodes`` with their component's lowest node as ``root`` and its minimum ``first_id`` as ``component_id``.

    ``nodes`` must have a unique long column ``node``. ``edges`` connects nodes ``a`` and ``b``, and should contain a
    spanning forest of each task's matches rather than every matched pair.
    """
    nodes_with_roots = nodes.join(
        find_component_roots(edges), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))
    component_ids = nodes_with_roots.groupBy(F.col("root").alias("key")).agg(
        F.min("first_id").alias("component_id")
    )
    return skew_safe_join(nodes_with_roots, F.col("root"), component_ids)


def find_component_roots(
    edges: DataFrame, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``node, root`` for every non-root node in ``edges``, where the root is the component's lowest node.

    Alternates two steps for a logarithmic number of iterations. First, tasks contract bounded chunks of edges into
    stars, keeping all edges from a node to its lower neighbours together. Then a join replaces each edge's lower
    endpoint with that endpoint's lowest neighbour (pointer jumping). Edges are never grouped by their lower endpoint,
    so a very large component does not cause skew. Each iteration is materialized in the shared directory.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_in_memory:
                # Carry over the highest node, which may have more edges in the next batch.
                stars = _contract_to_stars(buffer)
                buffer = [stars.slice(len(stars) - 1)]
                yield stars.slice(0, len(stars) - 1)
        if buffer:
            yield _contract_to_stars(buffer)

    prepare_workers(edges.sparkSession)
    edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        edges = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize_and_reset_stats(
            edges.mapInArrow(contract_partition, "node long, root long")
        )
        if _is_star_forest(edges):
            return edges
        min_neighbours = edges.groupBy(F.col("node").alias("key")).agg(
            F.min("root").alias("onward")
        )
        edges = skew_safe_join(edges, F.col("root"), min_neighbours).selectExpr(
            "node", "coalesce(onward, root) AS root"
        )


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in ("node", "root") for batch in batches]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[merge(np.arange(len(nodes)), *np.split(node_indices, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a child and a root."""
    endpoints = edges.selectExpr("stack(2, node, 0, root, 1) AS (id, is_root)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("sum(1 - is_root) + max(is_root) AS roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
