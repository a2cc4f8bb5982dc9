"""Position heatmaps and hotspots on a grid of square cells over each camera's image."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import to_columns, geometry
from footfall.operators.footage import distinct_boxes, zone_polygons
from footfall.operators.graphs import connected_components
from footfall.operators.ordered import over
from footfall.session import enable_exchange_reuse

CELL_PIXELS = 20

CELL_KEY = ("camera_id", "cell_x", "cell_y")


def position_heatmap(
    tracks: DataFrame, zones: DataFrame, cell_pixels: int = CELL_PIXELS
) -> DataFrame:
    """Return each cell's box count, its share of the camera's total, and its count of boxes outside all zones."""
    boxes = enable_exchange_reuse(_bin_boxes(tracks, cell_pixels))
    polygons = zone_polygons(zones).withColumnRenamed("camera_id", "zone_camera_id")
    is_in_zone = F.expr(
        f"camera_id = zone_camera_id AND {geometry.contains('outline', 'cx', 'cy')}"
    )
    return (
        boxes.selectExpr(*CELL_KEY, "1L AS boxes", "0L AS uncovered")
        .union(
            boxes.join(polygons, is_in_zone, "left_anti").selectExpr(
                *CELL_KEY, "0L", "1L"
            )
        )
        .groupBy(*CELL_KEY)
        .agg(*to_columns("sum(boxes) AS boxes", "sum(uncovered) AS uncovered"))
        # Each window partition is bounded by the number of cells in the camera's image.
        .selectExpr(
            *CELL_KEY,
            "boxes",
            f"boxes / sum(boxes) {over(['camera_id'])} AS share",
            "uncovered",
        )
    )


def find_hotspots(
    tracks: DataFrame, cell_pixels: int = CELL_PIXELS, density_factor: int = 2
) -> DataFrame:
    """Find candidate zones as connected regions of dense cells.

    A cell is dense if its box count is at least ``density_factor`` times the mean of the camera's non-empty cells.
    """
    camera_window = over(["camera_id"])
    dense_cells = (
        _bin_boxes(tracks, cell_pixels)
        .groupBy(*CELL_KEY)
        .agg(*to_columns("count(*) AS boxes"))
        .selectExpr(
            "*",
            f"boxes * count(*) {camera_window} >= {density_factor} * sum(boxes) {camera_window} AS is_dense",
        )
        .filter("is_dense")
        .drop("is_dense")
    )
    return connected_regions(
        dense_cells,
        ["camera_id"],
        "min(cell_x) AS cell_x",
        "min(struct(cell_x, cell_y)).cell_y AS cell_y",
        "count(*) AS cells",
        "sum(boxes) AS boxes",
        f"min(cell_x) * {cell_pixels} AS x_min",
        f"min(cell_y) * {cell_pixels} AS y_min",
        f"(max(cell_x) + 1) * {cell_pixels} AS x_max",
        f"(max(cell_y) + 1) * {cell_pixels} AS y_max",
    )


def connected_regions(
    cells: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Group cells (``cell_x, cell_y``) into 4-connected regions and return the keys and ``agg_exprs`` of each."""
    cells = enable_exchange_reuse(cells)
    non_key_cols = [name for name in cells.columns if name not in keys]
    node_expr = f"""struct({", ".join(non_key_cols)},
        struct(shiftright(cell_x, 5) AS x, shiftright(cell_y, 5) AS y) AS block,
        int(pmod(cell_x, 32) * 32 + pmod(cell_y, 32)) AS slot)"""
    # Include a self-loop for each cell so that an isolated cell still forms a region.
    candidate_links = cells.selectExpr(
        *keys,
        f"{node_expr} AS a",
        "stack(3, cell_x, cell_y, cell_x + 1, cell_y, cell_x, cell_y + 1) AS (x, y)",
    )
    links = candidate_links.join(
        cells.selectExpr(*keys, f"{node_expr} AS b", "cell_x AS x", "cell_y AS y"),
        [*keys, "x", "y"],
    )
    return (
        connected_components(links.drop("x", "y"), keys)
        .selectExpr(*keys, "component", "node.*")
        .groupBy(*keys, "component")
        .agg(*to_columns(*agg_exprs))
        .drop("component")
    )


def _bin_boxes(tracks: DataFrame, cell_pixels: int) -> DataFrame:
    return distinct_boxes(tracks).selectExpr(
        "camera_id",
        "cx",
        "cy",
        f"floor(cx / {cell_pixels}) AS cell_x",
        f"floor(cy / {cell_pixels}) AS cell_y",
    )
