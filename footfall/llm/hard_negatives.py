"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

A row that outscores the positive is more likely mislabelled than hard, and one that scores far lower gives no training
signal, so negatives come from a score window below each positive. Vectors are first quantized to integers, which
makes scores and ties deterministic across machines and summation orders.

The search is exact. Row blocks are crossed with anchor groups in a grid of bounded-size tiles. Each tile runs
:mod:`footfall.llm.vertical_scan` and returns only its top-k rows per window. When there are more tiles than cores,
blocks are scanned in waves of increasing size, and each wave's results narrow the windows for the next. Ignoring
ties, the number of rows returned per window then grows only logarithmically with the number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from footfall.llm.runtime import prepare_workers
from footfall.llm.vertical_scan import ColumnBlock
from footfall.session import materialize_and_reset_stats

SCALE = 256
TILE_ROWS = 1 << 15

# Below this block size, per-anchor setup takes longer than the scan itself.
MIN_BLOCK_ROWS = 1 << 12

# Factor by which each wave multiplies the total number of blocks scanned.
WAVE_GROWTH = 8

_UNBOUNDED_SCORE_WINDOW = (
    f"array(struct(0 AS place, {-(2**63)}L AS low, {2**63 - 1}L AS high))"
)
_HITS_SCHEMA = pa.schema(
    dict(anchor_id=pa.int64(), place=pa.int32(), vec_id=pa.int64(), score=pa.int64())
)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    scale: int = SCALE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Mine training triplets from rows of ``vec_id, label, embedding``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A row's score is its inner product with the anchor after each component ``x`` is quantized to ``floor(scale * x)``.
    Rows are ranked by descending score, with ties broken by smaller ID. An anchor's positives are the top
    ``n_positives`` other rows with its label. Each positive gets the top ``n_negatives`` rows with a different label
    whose score is within ``window_percent`` of its own (inclusive), ranked from 1. A positive without negatives,
    including any that scores below zero, produces no rows.

    A row is skipped if its ID, label, vector or any component is null, if a component is not finite, or if its squared
    norm after quantization would overflow a long. Shorter vectors are treated as zero-padded, and a very
    high-dimensional vector does not inflate the memory used by others. Rows are deduplicated by ID, keeping the minimum
    by vector and label. Extra columns are ignored, and empty input returns no rows.
    """
    low, high = window_percent
    if not 0 <= low <= high <= 100 or min(n_positives, n_negatives, tile_rows) < 1:
        raise ValueError(
            "The window must lie within 0 to 100 percent, and all counts must be positive"
        )
    quantized = materialize_and_reset_stats(_quantize(embeddings, is_anchor, scale))
    grid = _TileGrid(quantized, tile_rows)
    anchors = quantized.filter("is_anchor").selectExpr(
        "vec_id AS anchor_id", "label AS own_label", "vector AS own_vector"
    )

    positive_hits = materialize_and_reset_stats(
        grid.search(
            anchors.withColumn("windows", F.expr(_UNBOUNDED_SCORE_WINDOW)),
            n_positives,
            same_label=True,
        )
    )
    percent_expr = "CAST(score AS decimal(19, 0)) / 100"
    window_expr = f"struct(rank AS place, bigint(ceil({low} * {percent_expr})) AS low, bigint(floor({high} * {percent_expr})) AS high)"
    windows = positive_hits.groupBy("anchor_id").agg(
        F.collect_list(F.expr(window_expr)).alias("windows")
    )
    negative_hits = grid.search(
        anchors.join(windows, "anchor_id"), n_negatives, same_label=False
    )

    positive_pairs = positive_hits.selectExpr(
        "anchor_id", "rank AS place", "vec_id AS positive_id", "score AS positive_score"
    )
    return negative_hits.join(positive_pairs, ["anchor_id", "place"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    squared_norm_bound = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({scale} * double(x)) + 1, 2))"
    return (
        embeddings.select("vec_id", "label", "embedding", is_anchor.alias("is_anchor"))
        .filter(
            f"vec_id IS NOT NULL AND label IS NOT NULL AND {squared_norm_bound} < {2**63 - 2**20}D"
        )
        .withColumn(
            "vector", F.expr(f"transform(embedding, x -> floor({scale} * double(x)))")
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.expr("min(struct(vector, label, is_anchor)) AS row"))
        .select("vec_id", "row.*")
    )


class _TileGrid:
    """Grid of tiles covering each row-anchor pair once. Partitioned by ID alone to avoid skew by label or vector."""

    def __init__(self, rows: DataFrame, tile_rows: int):
        prepare_workers(rows.sparkSession)
        n_rows, n_anchors = rows.selectExpr("count(*)", "count_if(is_anchor)").first()
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        self._blocks = max(
            math.ceil(n_rows / tile_rows), min(n_cores, n_rows // MIN_BLOCK_ROWS), 1
        )
        self._groups = max(math.ceil(n_anchors / tile_rows), 1)
        self._waves = _waves(self._blocks, math.ceil(n_cores / self._groups))
        self._rows = rows.drop("is_anchor")

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return ``anchor_id, place, rank, vec_id, score`` for the top ``k`` rows in each of the anchors' ``windows``."""
        first_wave, *remaining_waves = self._waves
        top_k = _select_top_k(self._scan(first_wave, anchors, k, same_label), k)
        for blocks in remaining_waves:
            previous_top_k = materialize_and_reset_stats(top_k)
            hits = self._scan(
                blocks,
                _narrow_score_windows(
                    anchors, previous_top_k.filter(F.col("rank") == k)
                ),
                k,
                same_label,
            )
            top_k = _select_top_k(hits.union(previous_top_k.drop("rank")), k)
        return top_k

    def _scan(
        self, blocks: range, anchors: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        def group_by_tile(
            df: DataFrame, block_expr: str, group_expr: str
        ) -> GroupedData:
            # Tiles are small but compute-heavy, so give each its own task. Hash partitioning would not guarantee that.
            assigned_df = df.selectExpr(
                "*", f"{block_expr} AS block", f"{group_expr} AS anchor_group"
            )
            tile_expr = (
                f"int((block - {blocks[0]}) * {self._groups} + anchor_group) AS tile"
            )
            tiled_df = assigned_df.selectExpr(*df.columns, tile_expr)
            return tiled_df.repartitionById(len(blocks) * self._groups, "tile").groupBy(
                "tile"
            )

        row_block_expr = f"pmod(xxhash64(vec_id), {self._blocks})"
        wave_rows = self._rows.filter(
            f"{row_block_expr} BETWEEN {blocks[0]} AND {blocks[-1]}"
        )
        rows = group_by_tile(
            wave_rows, row_block_expr, _explode_range(range(self._groups))
        )
        anchors = group_by_tile(
            anchors,
            _explode_range(blocks),
            f"pmod(xxhash64(anchor_id), {self._groups})",
        )
        return rows.cogroup(anchors).applyInArrow(
            lambda row_block, anchor_group: _scan_tile(
                row_block, anchor_group, k, same_label
            ),
            "anchor_id long, place int, vec_id long, score long",
        )


def _waves(n_blocks: int, first_wave_size: int) -> list[range]:
    """Split the block IDs into consecutive ranges that grow geometrically from ``first_wave_size``."""
    boundaries = [0]
    while boundaries[-1] < n_blocks:
        boundaries.append(
            min(WAVE_GROWTH * boundaries[-1] or first_wave_size, n_blocks)
        )
    return [range(start, stop) for start, stop in pairwise(boundaries)]


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _narrow_score_windows(anchors: DataFrame, kth_hits: DataFrame) -> DataFrame:
    """Raise each full window's lower bound to its k-th score. The bound is inclusive because a smaller ID may tie."""
    lower_bounds = kth_hits.groupBy("anchor_id").agg(
        F.expr("map_from_entries(collect_list((place, score))) AS floors")
    )
    narrowed_expr = "struct(own.place, greatest(own.low, try_element_at(floors, own.place)) AS low, own.high)"
    windows = F.expr(f"transform(windows, own -> {narrowed_expr})")
    return (
        anchors.join(lower_bounds, "anchor_id", "left")
        .withColumn("windows", windows)
        .drop("floors")
    )


def _explode_range(values: range) -> str:
    return f"explode(sequence({values[0]}L, {values[-1]}L))"


def _scan_tile(rows: pa.Table, anchors: pa.Table, k: int, same_label: bool) -> pa.Table:
    """Scan a tile, bucketing vectors by dimension so that none is padded to more than twice its length."""
    bucket_pairs = product(
        _bucket_by_dimension(rows.sort_by("vec_id"), "vector"),
        _bucket_by_dimension(anchors, "own_vector"),
    )
    hits = [hit for pair in bucket_pairs for hit in _scan_bucket(*pair, k, same_label)]
    return pa.Table.from_struct_array(pa.array(hits, pa.struct(_HITS_SCHEMA)))


def _bucket_by_dimension(table: pa.Table, vector_col: str) -> list[pa.Table]:
    _, exponents = np.frexp(pc.list_value_length(table[vector_col]).to_numpy())
    return [table.filter(exponents == exponent) for exponent in np.unique(exponents)]


def _scan_bucket(
    rows: pa.Table, anchors: pa.Table, k: int, same_label: bool
) -> Iterator[tuple]:
    all_labels = pa.chunked_array(
        rows["label"].chunks + anchors["own_label"].chunks
    ).combine_chunks()
    labels, anchor_labels = np.split(
        all_labels.dictionary_encode().indices.to_numpy(), [len(rows)]
    )
    vectors = _to_padded_matrix(rows["vector"])
    anchor_vectors = _to_padded_matrix(anchors["own_vector"])
    # Truncate to the shared dimensions, since the rest contribute nothing to the inner product.
    vectors, anchor_vectors = (
        vectors[:, : anchor_vectors.shape[1]],
        anchor_vectors[:, : vectors.shape[1]],
    )
    ids = rows["vec_id"].to_numpy()
    block = ColumnBlock(vectors, anchor_vectors)

    anchor_columns = anchors.select(["anchor_id", "windows"]).to_pydict().values()
    for anchor_id, windows, label, vector in zip(
        *anchor_columns, anchor_labels, anchor_vectors, strict=True
    ):
        eligible = (
            (labels == label) & (ids != anchor_id) if same_label else labels != label
        )
        hits_per_window = block.search(
            vector, eligible, [(window["low"], window["high"]) for window in windows], k
        )
        for window, hits in zip(windows, hits_per_window, strict=True):
            yield from (
                (anchor_id, window["place"], ids[row], score) for row, score in hits
            )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the maximum length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
