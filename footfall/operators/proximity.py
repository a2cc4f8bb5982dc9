"""Grid-based spatial joins that compare only nearby rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from footfall.functions.geometry import squared_distance
from footfall.session import enable_exchange_reuse

# The grid covers images of up to this many pixels per side. Out-of-range coordinates are clamped to the
# border cells, which keeps results exact and bounds the number of cells one row can explode into.
GRID_REACH = 8192


def cell(coordinate: str, cell_size: float) -> str:
    """Return SQL for the index of the grid cell containing a coordinate."""
    return (
        f"int(floor(least(greatest({coordinate}, 0D), {GRID_REACH}D) / {cell_size}D))"
    )


def with_grid_cell(df: DataFrame, x: str, y: str, cell_size: float) -> DataFrame:
    """Add the ``grid_x, grid_y`` cell indices of each row's point."""
    return df.selectExpr(
        "*", f"{cell(x, cell_size)} AS grid_x", f"{cell(y, cell_size)} AS grid_y"
    )


def explode_grid_cells(
    df: DataFrame, x_range: tuple[str, str], y_range: tuple[str, str], cell_size: float
) -> DataFrame:
    """Explode each row into one row per ``grid_x, grid_y`` cell that its x and y ranges overlap."""
    return df.selectExpr(
        "*",
        f"explode(sequence({cell(x_range[0], cell_size)}, {cell(x_range[1], cell_size)})) AS grid_x",
        f"explode(sequence({cell(y_range[0], cell_size)}, {cell(y_range[1], cell_size)})) AS grid_y",
    )


def join_on_grid(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys`` and grid cell."""
    return left.join(right, [*keys, "grid_x", "grid_y"])


def proximity_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    origin: tuple[str, str],
    reach: tuple[str, str],
    target: tuple[str, str],
    cell_size: float,
) -> DataFrame:
    """Join each ``left`` row to the ``right`` rows whose ``target`` point may be within ``reach`` of its ``origin``.

    The result includes every true match. The caller must filter out false positives with an exact predicate.
    """
    x_range, y_range = (
        (f"{centre} - {extent}", f"{centre} + {extent}")
        for centre, extent in zip(origin, reach, strict=True)
    )
    return join_on_grid(
        explode_grid_cells(left, x_range, y_range, cell_size),
        with_grid_cell(right, *target, cell_size),
        keys,
    )


def find_close_pairs(
    points: DataFrame, keys: Sequence[str], id_col: str, radius: float
) -> DataFrame:
    """Return each group's pairs of points (``cx, cy``) at most ``radius`` apart as ``a, a_x, a_y, b, b_x, b_y``.

    Each pair appears once: ``a`` is the point with the lower x, with ties broken by ``id_col``.
    """
    cell_size = 4 * radius
    points = enable_exchange_reuse(points.selectExpr(*keys, id_col, "cx", "cy"))
    a, b = (
        points.selectExpr(
            *keys, f"{id_col} AS {side}", f"cx AS {side}_x", f"cy AS {side}_y"
        )
        for side in "ab"
    )
    search_cells = explode_grid_cells(
        a,
        ("a_x", f"a_x + {radius}D"),
        (f"a_y - {radius}D", f"a_y + {radius}D"),
        cell_size,
    )
    is_close = f"{squared_distance('a_x', 'a_y', 'b_x', 'b_y')} <= {radius * radius}D"
    return (
        join_on_grid(search_cells, with_grid_cell(b, "b_x", "b_y", cell_size), keys)
        .filter(f"(a_x < b_x OR a_x = b_x AND a < b) AND {is_close}")
        .drop("grid_x", "grid_y")
    )
