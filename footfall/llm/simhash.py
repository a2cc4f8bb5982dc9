"""Near-duplicate detection using SimHash and an exact Hamming distance search over vantage-point trees."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from footfall.llm.components import label_components, merge
from footfall.llm.runtime import (
    skew_safe_join,
    document_key,
    map_texts,
    temp_column_name,
)
from footfall.llm.segments import split_into_segments
from footfall.llm.tiles import assign_tiles
from footfall.llm.vantage import ShardTree, find_neighbours
from footfall.session import materialize_and_reset_stats

SEED = 42
SHARD_ROWS = 1 << 16
TILE_ROWS = 1 << 20
MAX_DEPTH = 14
SAMPLES_PER_SHARD = 64

# Fingerprints within Hamming distance d are within d // 2 in at least one half. One tree per half searches this
# smaller radius, which needs far less overlap between shards than a single tree over all 64 bits.
HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle is counted. A text
    shorter than ``shingle_words`` is treated as a single shingle. Returns zero if the text is null or has no words.
    """
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for segment in split_into_segments(text or ""):
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + segment.encode().lower().split()
        )
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(shingle_words)), strict=False),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return fingerprint(text, len(words))
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest non-null ``doc_id`` in the connected component, or null if all its ids are null. Null and empty texts
    have fingerprint zero, which is matched like any other. Duplicate rows are preserved and other columns are
    ignored. Very long texts are processed in segments, and empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row, with the smallest id, per :func:`near_duplicates` component."""
    representatives = (
        _assign_components(docs, shingle_words, max_distance)
        .filter("document.doc_id <=> component_id")
        .groupBy("root")
        .agg(F.min("document").alias("key"))
    )
    key_col = temp_column_name(docs)
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return skew_safe_join(distinct_docs, F.col(key_col), representatives, "semi").drop(
        key_col
    )


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = 3,
    shard_rows: int = SHARD_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Map each distinct fingerprint (``key``) in ``doc_id, fingerprint`` rows to its ``root`` and ``component_id``.

    Fingerprints are deduplicated, then sharded by the top levels of trees fitted to a sample of at most about a
    million. Fingerprints near a boundary are replicated to the neighbouring shards. Each shard is searched with its
    own tree and returns a spanning forest, which avoids emitting every pair in a dense cluster.
    """
    nodes = materialize_and_reset_stats(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    trees = nodes.sparkSession.sparkContext.broadcast(
        _fit_shard_trees(nodes, max_distance // 2, shard_rows)
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half, tree in enumerate(trees.value):
                points, shard, is_primary = tree.route(
                    batch["node"].to_numpy().view(np.uint64)
                )
                yield pa.record_batch(
                    {
                        "node": points.view(np.int64),
                        "cell": 2 * shard + half,
                        "at_home": is_primary,
                    }
                )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _spanning_forest(tile, max_distance)

    assignments = nodes.select("node").mapInArrow(
        route_to_shards, "node long, cell long, at_home boolean"
    )
    edges = (
        assign_tiles(assignments, tile_rows)
        .groupBy("cell", "tile")
        .applyInArrow(search_tile, "a long, b long")
    )
    return label_components(nodes, edges).selectExpr(
        "node AS key", "root", "component_id"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprint(text: str | None) -> tuple[int]:
        return (fingerprint(text, shingle_words),)

    keyed_docs = docs.select(document_key().alias("document"), "text")
    fingerprints = materialize_and_reset_stats(
        map_texts(keyed_docs, "text", "fingerprint long", compute_fingerprint).drop(
            "text"
        )
    )
    components = fingerprint_components(
        fingerprints.select("document.doc_id", "fingerprint"), max_distance
    )
    return skew_safe_join(fingerprints, F.col("fingerprint"), components)


def _fit_shard_trees(nodes: DataFrame, radius: int, shard_rows: int) -> list[ShardTree]:
    n_nodes = max(nodes.count(), 1)
    n_shards = max(
        n_nodes / shard_rows, nodes.sparkSession.sparkContext.defaultParallelism
    )
    depth = min(math.ceil(math.log2(n_shards)), MAX_DEPTH)
    sample_df = nodes.select("node").sample(
        min((SAMPLES_PER_SHARD << depth) / n_nodes, 1 / 8), SEED
    )
    sample = sample_df.toArrow()["node"].to_numpy().astype(np.uint64)
    np.random.default_rng(SEED).shuffle(sample)
    return [ShardTree.fit(sample, depth, mask, radius) for mask in HALF_MASKS]


def _spanning_forest(tile: pa.Table, max_distance: int) -> pa.Table:
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    mask = HALF_MASKS[tile["cell"][0].as_py() % 2]
    indexed_rows, probe_rows = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("indexed", "probing")
    )
    points = nodes.view(np.uint64)
    root_indices = np.arange(len(nodes))
    pairs = []
    n_buffered = 0
    for matches, probes in find_neighbours(
        points[indexed_rows], points[probe_rows], max_distance, mask, max_distance // 2
    ):
        pairs.append(np.stack([indexed_rows[matches], probe_rows[probes]]))
        n_buffered += len(matches)
        if n_buffered >= len(nodes):
            root_indices = merge(root_indices, *np.hstack(pairs))
            pairs = []
            n_buffered = 0
    roots = nodes[merge(root_indices, *np.hstack(pairs)) if pairs else root_indices]
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
