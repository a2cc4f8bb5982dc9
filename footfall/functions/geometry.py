"""Planar geometry on polygons stored as implicitly closed rings of type ``array<struct<x, y>>``.

The predicates use only differences and products, so they are exact on pixel coordinates.
"""

from __future__ import annotations

# The bounding box centre, used as a person's position.
CENTRE_X = "((x1 + x2) / 2)"
CENTRE_Y = "((y1 + y2) / 2)"

TYPICAL_EDGE_COUNT = 10


def squared_distance(x1: str, y1: str, x2: str, y2: str) -> str:
    """Return the squared Euclidean distance. Exact on pixel coordinates, so prefer it for comparing and ranking."""
    return f"(({x2} - {x1}) * ({x2} - {x1}) + ({y2} - {y1}) * ({y2} - {y1}))"


def distance(x1: str, y1: str, x2: str, y2: str) -> str:
    """Return the Euclidean distance."""
    return f"sqrt({squared_distance(x1, y1, x2, y2)})"


def is_non_null_polygon(polygon: str) -> str:
    """Check that the polygon and all of its coordinates are non-null."""
    return f"(forall({polygon}, v -> v.x IS NOT NULL AND v.y IS NOT NULL) IS TRUE)"


def remove_repeated_vertices(polygon: str) -> str:
    """Remove consecutive duplicate vertices, treating the last and first as adjacent."""
    return f"filter({polygon}, (v, i) -> v != {polygon}[(i + 1) % size({polygon})])"


def edges(polygon: str) -> str:
    """Return the polygon's edges as an array of ``struct<x1, y1, x2, y2>``."""
    next_vertex = f"{polygon}[(i + 1) % size({polygon})]"
    return f"transform({polygon}, (v, i) -> struct(v.x AS x1, v.y AS y1, {next_vertex}.x AS x2, {next_vertex}.y AS y2))"


def outline(polygon: str) -> str:
    """Build a prepared polygon for repeated spatial tests; null if the polygon or any coordinate is null.

    The struct holds the bounding box, the ``edges``, and ``risers``: non-horizontal edges oriented by increasing y.
    """
    upward_edge = """struct(least(e.y1, e.y2) AS low, greatest(e.y1, e.y2) AS high, IF(e.y1 < e.y2, e.x1, e.x2) AS x,
        (e.x2 - e.x1) * sign(e.y2 - e.y1) AS run, abs(e.y2 - e.y1) AS rise)"""
    return f"""IF({is_non_null_polygon(polygon)}, struct(
        array_min({polygon}.x) AS x1, array_min({polygon}.y) AS y1,
        array_max({polygon}.x) AS x2, array_max({polygon}.y) AS y2,
        {polygon}.y AS levels, {edges(polygon)} AS edges,
        transform(filter({edges(polygon)}, e -> e.y1 != e.y2), e -> {upward_edge}) AS risers), NULL)"""


def edge_orientation(edge: str, x: str, y: str) -> str:
    """Return the cross product whose sign gives the side of the edge the point is on; zero if collinear."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def contains(shape: str, x: str, y: str) -> str:
    """Check whether a point is strictly inside an :func:`outline`, using the even-odd rule. Never null.

    Each non-horizontal edge spanning the point's y contributes -1 if it is left of the point, 1 if it is right
    and 0 if it passes through it, so the product is negative only for interior points. Vertices and horizontal
    edges need a separate boundary check, which applies only when the point's y equals that of a vertex.
    """

    def crossing_sign(edge: str) -> str:
        cross_product = (
            f"{edge}.run * ({y} - {edge}.low) - {edge}.rise * ({x} - {edge}.x)"
        )
        return f"IF({y} >= {edge}.low AND {y} < {edge}.high, sign({cross_product}), 1D)"

    # Unroll the product for typical edge counts: Spark interprets lambdas but uses codegen for plain expressions.
    sign_product = f"""IF(size({shape}.risers) <= {TYPICAL_EDGE_COUNT},
        {" * ".join(crossing_sign(f"get({shape}.risers, {i})") for i in range(TYPICAL_EDGE_COUNT))},
        aggregate({shape}.risers, 1D, (product, e) -> product * {crossing_sign("e")}))"""
    in_bbox = f"{x} > {shape}.x1 AND {x} < {shape}.x2 AND {y} > {shape}.y1 AND {y} < {shape}.y2"
    on_boundary = f"""array_contains({shape}.levels, {y}) AND exists({shape}.edges,
        e -> e.y1 = {y} AND (e.x1 = {x} OR e.y2 = {y} AND (e.x1 < {x}) != (e.x2 < {x})))"""
    return f"IF({in_bbox}, {sign_product} < 0 AND NOT ({on_boundary}), false)"


def edges_intersect(a: str, b: str) -> str:
    """Check whether two edges intersect, including at their endpoints."""
    overlap_conditions = [
        f"least({p}.{axis}1, {p}.{axis}2) <= greatest({q}.{axis}1, {q}.{axis}2)"
        for axis in "xy"
        for p, q in ((a, b), (b, a))
    ]
    straddle_conditions = [
        f"sign({edge_orientation(p, f'{q}.x1', f'{q}.y1')}) * sign({edge_orientation(p, f'{q}.x2', f'{q}.y2')}) <= 0"
        for p, q in ((a, b), (b, a))
    ]
    return f"({' AND '.join(overlap_conditions + straddle_conditions)})"


def is_collinear(shape: str) -> str:
    """Check whether all vertices of a prepared polygon are collinear. Assumes no consecutive duplicate vertices."""
    return f"forall({shape}.edges, e -> {edge_orientation(f'{shape}.edges[0]', 'e.x1', 'e.y1')} = 0)"


def is_self_intersecting(shape: str) -> str:
    """Check whether non-adjacent edges of a prepared polygon intersect. Assumes no consecutive duplicate vertices.

    In a simple ring, every edge intersects exactly three edges: itself and its two neighbours.
    """
    return f"exists({shape}.edges, e -> size(filter({shape}.edges, f -> {edges_intersect('e', 'f')})) > 3)"


def polygons_intersect(a: str, b: str) -> str:
    """Check whether two simple prepared polygons intersect: one contains the other, or their edges intersect."""
    containment = [
        contains(p, f"{q}.edges[0].x1", f"{q}.edges[0].y1") for p, q in ((a, b), (b, a))
    ]
    return f"({' OR '.join(containment)} OR exists({a}.edges, e -> exists({b}.edges, f -> {edges_intersect('e', 'f')})))"


def shoelace_sums(polygon: str) -> str:
    """Return signed sums ``struct<area2, x, y>``: the area is ``area2 / 2``, the centroid ``(x, y) / (3 * area2)``."""
    cross_product = "(e.x1 * e.y2 - e.x2 * e.y1)"
    return f"""aggregate({edges(polygon)}, struct(0D AS area2, 0D AS x, 0D AS y), (total, e) -> struct(
        total.area2 + {cross_product} AS area2,
        total.x + (e.x1 + e.x2) * {cross_product} AS x,
        total.y + (e.y1 + e.y2) * {cross_product} AS y))"""
