"""Tests SimHash fingerprints against a reference implementation and vantage-point tree search against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from footfall.llm import segments, simhash, vantage
from footfall.llm.runtime import prepare_workers
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import (
    documents,
    groups,
    get_group_min_ids,
    make_edge_case_rows,
    make_random_text,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    value = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return value - (value >> 63 << 64)


def is_close(a: int, b: int) -> bool:
    return ((a ^ b) & vantage.ALL_BITS).bit_count() <= 3


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints: chains with small Hamming distances, plus a third sharing their high 32 bits."""
    rng, points = random.Random(count), [0]
    while len(points) < count * 2 // 3:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        points.append(
            points[-1] ^ flip_mask if rng.random() < 0.8 else rng.getrandbits(64)
        )
    return np.unique(
        np.array(
            points + [7 << 61 | rng.getrandbits(18) for _ in range(count // 3)],
            np.uint64,
        )
    )


@pytest.mark.parametrize("segment_chars", [1, 7, 1000])
@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        " \x0b",
        "One",
        "a\tB",
        "É é\xa0x\x1cy z\n",
        "a b a b a b",
        make_random_text(1, 4),
        make_random_text(2, 90),
    ],
)
def test_fingerprint_matches_reference(monkeypatch, segment_chars, text):
    monkeypatch.setattr(segments, "SEGMENT_CHARS", segment_chars)
    assert simhash.fingerprint(text) == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_sharded_tree_search_finds_all_pairs_within_radius(monkeypatch, radius):
    monkeypatch.setattr(vantage, "LEAF_POINTS", 4)
    monkeypatch.setattr(vantage, "LEAF_COMPARISONS", 200)
    points = make_clustered_fingerprints(1500)
    actual_pairs = set()
    for mask in simhash.HALF_MASKS:
        routed, shard_ids, is_primary = vantage.ShardTree.fit(
            points[::9], 4, mask, radius // 2
        ).route(points)
        assert sorted(routed[is_primary]) == list(points)
        for shard_id in set(shard_ids):
            indexed_points = routed[(shard_ids == shard_id) & is_primary]
            query_points = routed[shard_ids == shard_id]
            for a, b in vantage.find_neighbours(
                indexed_points, query_points, radius, mask, radius // 2
            ):
                actual_pairs.update(
                    map(frozenset, zip(indexed_points[a], query_points[b], strict=True))
                )
    expected_indices = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= radius)
    assert actual_pairs == set(map(frozenset, points[expected_indices]))


def test_random_fingerprints_are_routed_to_few_shards():
    points = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    routed, shard_ids, is_primary = vantage.ShardTree.fit(
        points[:4096], 6, simhash.HALF_MASKS[0], 1
    ).route(points)
    assert len(routed) < 3.5 * len(points)
    assert np.bincount(shard_ids[is_primary]).max() < 3 * len(points) / 64


def test_components_match_reference_with_skewed_shards(spark):
    prepare_workers(spark)
    points = make_clustered_fingerprints(600).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(points)), "doc_id long, fingerprint long"
    )
    components_df = simhash.fingerprint_components(
        fingerprints_df, shard_rows=50, tile_rows=25
    )
    assert rows(components_df, "key", "component_id") == sort_nulls_first(
        zip(points, groups(points, is_close), strict=True)
    )


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[int], list[int]]:
    near_duplicates = [
        f"{make_random_text(n % 4, 1500)} {make_random_text(100 + n, n % 7)}"
        for n in range(24)
    ]
    docs = [
        *enumerate([*near_duplicates, near_duplicates[0].upper()], -5),
        *make_edge_case_rows(),
    ]
    fingerprints = [reference_simhash(text) for _, text in docs]
    return docs, fingerprints, groups(fingerprints, is_close)


def test_assigns_fingerprint_and_group_to_every_row(spark, corpus):
    docs, fingerprints, group_ids = corpus
    ids = [doc_id for doc_id, _ in docs]
    assert len(set(group_ids)) < len(set(fingerprints))
    expected = sort_nulls_first(
        zip(ids, fingerprints, get_group_min_ids(ids, group_ids), strict=True)
    )
    assert rows(simhash.near_duplicates(documents(spark, docs))) == expected


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    docs, _, group_ids = corpus
    rows_by_group = defaultdict(list)
    for row, group_id in zip(docs, group_ids, strict=True):
        rows_by_group[group_id].append(row)
    deduplicated_df = simhash.drop_near_duplicates(docs_df := documents(spark, docs))
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == sort_nulls_first(
        group_rows[0] for group_rows in rows_by_group.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
