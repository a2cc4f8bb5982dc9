"""Partition the overlapping cells of a similarity join into tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import to_columns
from footfall.llm.runtime import skew_safe_join
from footfall.session import materialize_and_reset_stats


def assign_tiles(members: DataFrame, rows_per_tile: int) -> DataFrame:
    """Add a ``tile`` number and the role flags ``indexed`` and ``probing`` to each cell member.

    Each input row has a ``cell``, a long ``node`` that is unique within the cell, and ``at_home``, which is false
    for rows replicated from a neighbouring cell. For each home member and any member of the same cell, exactly one
    tile indexes the former and is probed by the latter. A normal cell is a single tile. An oversized cell is split
    into a grid of tiles, so that no tile has much more than ``rows_per_tile`` rows in either role.
    """
    grid_sizes = members.groupBy(F.col("cell").alias("key")).agg(
        *to_columns(
            f"ceil(count_if(at_home) / {rows_per_tile}) AS height",
            f"ceil(count(*) / {rows_per_tile}) AS width",
        )
    )
    column_tiles = "sequence(x, height * width - 1, width)"
    row_tiles = "sequence(y * width, y * width + width - 1)"
    role_exprs = (
        "at_home AND tile DIV width = y AS indexed",
        "tile % width = x AS probing",
    )
    return (
        skew_safe_join(
            members,
            F.col("cell"),
            materialize_and_reset_stats(grid_sizes.filter("width > 1")),
        )
        .withColumns({dim: F.greatest(dim, F.lit(1)) for dim in ("height", "width")})
        .selectExpr(
            "*", "pmod(xxhash64(node), height) AS y", "pmod(xxhash64(node), width) AS x"
        )
        .selectExpr(
            "*",
            f"explode(IF(at_home, array_union({column_tiles}, {row_tiles}), {column_tiles})) AS tile",
        )
        .selectExpr(*members.columns, "tile", *role_exprs)
    )
