"""Find near-duplicate embeddings with an exact range join over pivot-based Voronoi cells.

For unit vectors, a cosine similarity of at least ``t`` means a distance of at most ``radius = sqrt(2 - 2t)``. Each
vector's home cell is that of its nearest pivot. Its *gap* to another cell is the distance to that cell's pivot minus
the distance to its own. By the triangle inequality, the gaps of two matching vectors to each other's cells sum to at
most twice the radius. At least one gap is therefore within the radius, so it suffices to replicate each vector to
the cells with such a gap. Cells are then joined independently, with no false negatives.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.components import label_components, merge
from footfall.llm.runtime import skew_safe_join, prepare_workers
from footfall.llm.tiles import assign_tiles
from footfall.session import materialize_and_reset_stats

MAX_PIVOTS = 4096
TILE_ROWS = 8192
BLOCK_ROWS = 128

# Widens the distance bounds well beyond floating-point error. May add replication but never affects correctness.
TOLERANCE = 1e-6

_IS_VALID_EMBEDDING = "label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"

Pivots = dict[tuple[int, int], np.ndarray]


def find_near_duplicates(
    embeddings: DataFrame, min_cosine: float = 0.93, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every input row of ``vec_id, embedding, label``.

    Two rows match if they have the same non-null label and vector dimension, and their double-precision cosine
    similarity is at least ``min_cosine``. ``n_links`` counts the other rows matched directly. ``component_id`` is the
    minimum ID in the row's connected component, and ``kept`` is true when that is the row's own ID.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, never match. Exact duplicates,
    including repeated rows, match each other and are deduplicated before the join. Null IDs are ignored when choosing
    a component ID. Extra columns are ignored, and empty input returns no rows. Each task holds at most about
    ``2 * tile_rows`` vectors, regardless of label or cell size.
    """
    prepare_workers(embeddings.sparkSession)
    points = embeddings.selectExpr(
        "vec_id", f"IF({_IS_VALID_EMBEDDING}, struct(label, embedding), NULL) AS point"
    )
    valid_points = points.filter("point IS NOT NULL")
    nodes = materialize_and_reset_stats(
        _route_to_cells(valid_points, math.sqrt(2 - 2 * min_cosine))
    )

    def find_tile_matches(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_cosine)

    cell_members = nodes.selectExpr("*", "explode(visits) AS pivot").selectExpr(
        "struct(point.label, size(point.embedding), pivot) AS cell",
        "pivot = home AS at_home",
        *("node", "copies", "home", "visits", "point.embedding"),
    )
    tiles = assign_tiles(cell_members, tile_rows).withColumn(
        "visits", F.expr("IF(indexed, visits, NULL)")
    )
    edges = materialize_and_reset_stats(
        tiles.groupBy("cell", "tile").applyInArrow(
            find_tile_matches, "a long, b long, partners long"
        )
    )

    match_counts = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    point_results = (
        label_components(nodes.select("node", "first_id"), edges)
        .join(match_counts, "node", "left")
        .join(nodes.select("node", "point", "copies"), "node")
        .selectExpr(
            "point AS key",
            "coalesce(partners, 0) + copies - 1 AS n_links",
            "component_id",
        )
    )
    invalid_points = points.filter("point IS NULL").selectExpr(
        "*", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        skew_safe_join(valid_points, F.col("point"), point_results)
        .unionByName(invalid_points)
        .selectExpr(
            "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
        )
    )


def assign_cells(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a boolean mask of all cells it is assigned to, including that one."""
    pivot_distances = _pairwise_distances(vectors, pivots)
    home_cells = pivot_distances.argmin(axis=1)
    min_distances = pivot_distances.min(axis=1, keepdims=True)
    gap = pivot_distances - min_distances
    # In Euclidean space the gap argument also applies to the distance to the hyperplane between two cells, which
    # avoids most replication when there are many pivots.
    near_boundary = (
        gap * (pivot_distances + min_distances)
        <= radius * _pairwise_distances(pivots[home_cells], pivots) + TOLERANCE
    )
    return home_cells, (gap <= radius + TOLERANCE) & near_boundary


def _route_to_cells(points: DataFrame, radius: float) -> DataFrame:
    """Deduplicate points and add a ``node`` ID, ``copies``, ``first_id`` and cell assignments (``home``, ``visits``)."""
    pivots = points.sparkSession.sparkContext.broadcast(_sample_pivots(points))

    @F.arrow_udf("struct<home: smallint, visits: array<smallint>>")
    def route_vectors(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        home_cells = np.zeros(len(vectors), np.int16)
        assigned_cells = [[0]] * len(vectors)
        for group_key, indices in _group_by_label_and_dimension(
            labels, vectors
        ).items():
            if group_key in pivots.value:
                for block in _blocks(indices):
                    home_cells[block], cell_masks = assign_cells(
                        _l2_normalize(vectors.take(block)),
                        pivots.value[group_key],
                        radius,
                    )
                    for index, cell_mask in zip(block, cell_masks, strict=True):
                        assigned_cells[index] = np.flatnonzero(cell_mask).astype(
                            np.int16
                        )
        return pa.StructArray.from_arrays(
            [home_cells, pa.array(assigned_cells, pa.list_(pa.int16()))],
            ["home", "visits"],
        )

    return (
        points.groupBy("point")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn(
            "route", route_vectors(F.xxhash64("point.label"), "point.embedding")
        )
        .selectExpr(
            "monotonically_increasing_id() AS node",
            "point",
            "copies",
            "first_id",
            "route.*",
        )
    )


def _sample_pivots(points: DataFrame) -> Pivots:
    """Sample up to ``MAX_PIVOTS`` rows uniformly, so larger labels get more pivots. A label with none is one cell."""
    n_pivots = min(math.ceil(math.sqrt(points.count()) / 2), MAX_PIVOTS)
    sample = points.orderBy(F.xxhash64("vec_id", "point")).limit(n_pivots)
    table = sample.select(F.xxhash64("point.label"), "point.embedding").toArrow()
    labels, vectors = (column.combine_chunks() for column in table.columns)
    groups = _group_by_label_and_dimension(labels, vectors)
    return {
        group_key: np.unique(_l2_normalize(vectors.take(indices)), axis=0)
        for group_key, indices in groups.items()
    }


def _group_by_label_and_dimension(
    labels: pa.Array, vectors: pa.Array
) -> dict[tuple[int, int], np.ndarray]:
    """Return the vector indices for each ``(label, dimension)`` pair."""
    groups = defaultdict(list)
    for index, group_key in enumerate(
        zip(labels.to_pylist(), vectors.value_lengths().to_pylist(), strict=True)
    ):
        groups[group_key].append(index)
    return {group_key: np.array(indices) for group_key, indices in groups.items()}


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each matched node ``a`` with its component root ``b`` and its count of matching rows within the tile."""
    tile = tile.sort_by("node")
    vectors = _l2_normalize(tile["embedding"].combine_chunks())
    nodes, copies, home_cells = (
        tile[name].to_numpy() for name in ("node", "copies", "home")
    )
    build_indices, probe_indices = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("indexed", "probing")
    )
    probe_vectors = vectors[probe_indices].T
    roots = np.arange(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)
    for block in _blocks(build_indices):
        row, column = np.nonzero(vectors[block] @ probe_vectors >= min_cosine)
        a, b = block[row], probe_indices[column]
        assigned_cells = tile["visits"].take(block)
        cell_masks = np.zeros((len(block), MAX_PIVOTS), bool)
        cell_masks[
            pc.list_parent_indices(assigned_cells).to_numpy(),
            pc.list_flatten(assigned_cells).to_numpy(),
        ] = True
        # Count each pair once: in one order if both share a home cell, and in the lower-numbered cell if each is
        # replicated to the other's.
        is_canonical = np.where(
            home_cells[a] == home_cells[b],
            a < b,
            (home_cells[a] < home_cells[b]) | ~cell_masks[row, home_cells[b]],
        )
        a, b = a[is_canonical], b[is_canonical]
        np.add.at(match_counts, a, copies[b])
        np.add.at(match_counts, b, copies[a])
        roots = merge(roots, a, b)
    has_match = match_counts > 0
    return pa.table(
        {
            "a": nodes[has_match],
            "b": nodes[roots[has_match]],
            "partners": match_counts[has_match],
        }
    )


def _blocks(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + BLOCK_ROWS]
        for start in range(0, len(indices), BLOCK_ROWS)
    )


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a matrix of unit rows, scaling first to avoid overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))
