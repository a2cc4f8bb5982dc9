"""List ranking and connected components for graphs of any size.

Nearly all links are local, so one shuffle co-locates them and NumPy resolves them within each task,
in bounded batches. Only links that cross batches need iterative joins, whose number is logarithmic
in the length of the longest chain. Each iteration is materialized to the shared directory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import to_columns
from footfall.session import materialize, materialize_and_reset_stats

LINKS_PER_TASK = 100_000

_POINTER_COLUMNS = ("node", "target", "hops", "settled")


def chain_positions(nodes: DataFrame) -> DataFrame:
    """Return each node with the head of its chain (``start_us, start_number``) and its 1-based ``position``.

    A node is keyed by ``camera_id, us, number`` and references its predecessor, which is earlier in time, in
    ``previous_us, previous_number``; these are null for a chain head. The result does not depend on
    partitioning, but the more links fall within one Arrow batch, the less work is left for the joins.
    """

    def compress_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Point each node at its chain head or, if the chain leaves the batch, at the first ancestor outside it."""
        for batch in batches:
            node_index = pd.MultiIndex.from_frame(batch[["camera_id", "us", "number"]])
            parent_idx = node_index.get_indexer(
                pd.MultiIndex.from_frame(batch[["camera_id", "to_us", "to_number"]])
            )
            row_idx = np.arange(len(batch))
            head = np.where(parent_idx < 0, row_idx, parent_idx)
            hops = (head != row_idx).astype(np.int64)
            while (head != head[head]).any():
                hops, head = hops + hops[head], head[head]
            leaves_batch = parent_idx[head] < 0
            yield batch.assign(
                to_us=batch["to_us"].to_numpy()[head],
                to_number=batch["to_number"].to_numpy()[head],
                hops=hops + leaves_batch,
                settled=~leaves_batch,
                is_tail=~np.isin(row_idx, parent_idx[parent_idx != row_idx]),
            )

    keys = ["camera_id"]
    link_schema = "camera_id long, us long, number long, to_us long, to_number long"
    links = nodes.selectExpr(
        *keys,
        "us",
        "bigint(number) AS number",
        "coalesce(previous_us, us) AS to_us",
        "bigint(coalesce(previous_number, number)) AS to_number",
    )
    compressed = links.mapInPandas(
        compress_paths, f"{link_schema}, hops long, settled boolean, is_tail boolean"
    )
    pointers = materialize(compressed).selectExpr(
        "*",
        "struct(us, number) AS node",
        "struct(to_us AS us, to_number AS number) AS target",
    )
    # A cross-batch pointer can only target a tail: a node with no successor in its own batch.
    boundary_nodes = pointers.where("NOT settled AND hops = 1").selectExpr(
        *keys, "target AS node"
    )
    boundary_roots = _resolve_roots(
        pointers.where("is_tail").join(boundary_nodes, [*keys, "node"], "left_semi"),
        keys,
    )
    return _jump_pointers(pointers, boundary_roots, keys).selectExpr(
        *keys,
        "node.*",
        "target.us AS start_us",
        "target.number AS start_number",
        "hops + 1 AS position",
    )


def components_within_blocks(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys, ``node`` and ``component`` label of every linked node, assuming no link crosses blocks.

    ``links`` holds the two endpoints as structs ``a`` and ``b``. Besides any other fields, a node has a
    ``block``, which holds a bounded number of nodes, and a numeric or string ``slot`` unique in that block.
    """

    @F.arrow_udf("array<struct<place: int, root: int>>")
    def label_components(endpoints: pa.Array) -> pa.Array:
        """Return the array index of each node and of its component's root, the node with the lowest slot.

        ``endpoints`` holds one array of slots per block, with two consecutive elements per link.
        """
        lengths = endpoints.value_lengths().to_numpy()
        block = np.repeat(np.arange(len(endpoints)), lengths)
        slot = (
            pc.rank(endpoints.flatten(), tiebreaker="dense").to_numpy().astype(np.int64)
        )
        _, first_idx, node = np.unique(
            block << 32 | slot, return_index=True, return_inverse=True
        )
        root = np.arange(len(first_idx))
        left = node[::2]
        right = node[1::2]
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root != root[root]).any():
                root = root[root]
        local_idx = (
            first_idx - (np.cumsum(lengths) - lengths)[block[first_idx]]
        ).astype(np.int32)
        offsets = np.searchsorted(
            block[first_idx], np.arange(len(endpoints) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays([local_idx, local_idx[root]], ["place", "root"]),
        )

    return (
        links.selectExpr(*keys, "a.block", "array(a, b) AS ends")
        .repartition(*keys, "block")
        .groupBy(*keys, "block")
        .agg(*to_columns("flatten(collect_list(ends)) AS ends"))
        .withColumn("labels", label_components("ends.slot"))
        .selectExpr(*keys, "block", "ends", "inline(labels)")
        # Labelling a component by its lowest slot is independent of link order, so task retries are deterministic.
        .selectExpr(
            *keys, "ends[place] AS node", "struct(block, ends[root].slot) AS component"
        )
    )


def connected_components(
    links: DataFrame, keys: Sequence[str], links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label connected components like :func:`components_within_blocks`, but allow links that cross blocks.

    Per-block components are merged along the cross-block links by iterative joins, until no key has more
    than ``links_per_task`` such links left. The remainder is then resolved as a single block.
    """
    links = materialize(links)
    cross_links = links.where("a.block != b.block")
    if cross_links.isEmpty():
        return components_within_blocks(links, keys)
    self_loops = cross_links.selectExpr(*keys, "stack(2, a, a, b, b) AS (a, b)")
    labelled = materialize(
        components_within_blocks(
            links.where("a.block = b.block").unionByName(self_loops), keys
        )
    )
    cross_links = _relabel_edges(
        cross_links, labelled.withColumnRenamed("component", "target"), keys
    )
    while (
        not cross_links.groupBy(*keys)
        .count()
        .where(f"count > {links_per_task}")
        .isEmpty()
    ):
        # Merge each component into its lowest neighbour, which at least halves their number every two iterations.
        roots = _resolve_roots(
            cross_links.selectExpr(
                *keys, "stack(2, a, least(a, b), b, least(a, b)) AS (node, target)"
            )
            .groupBy(*keys, "node")
            .agg(*to_columns("min(target) AS target"))
            .selectExpr("*", "0L AS hops", "target = node AS settled"),
            keys,
        )
        cross_links = _relabel_edges(cross_links, roots, keys)
        labelled = materialize_and_reset_stats(_relabel(labelled, roots, keys))
    node_exprs = (
        f"struct({side} AS name, 0 AS block, to_json({side}) AS slot) AS {side}"
        for side in "ab"
    )
    label_type = labelled.schema["component"].dataType.simpleString()
    roots = components_within_blocks(
        cross_links.selectExpr(*keys, *node_exprs), keys
    ).selectExpr(
        *keys,
        "node.name AS node",
        f"from_json(component.slot, '{label_type}') AS target",
    )
    return _relabel(labelled, roots, keys)


def _relabel(labelled: DataFrame, mapping: DataFrame, keys: Sequence[str]) -> DataFrame:
    joined = labelled.join(
        mapping.selectExpr(*keys, "node AS component", "target"),
        [*keys, "component"],
        "left",
    )
    return joined.selectExpr(*keys, "node", "coalesce(target, component) AS component")


def _relabel_edges(
    links: DataFrame, mapping: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace each endpoint with its ``target`` in ``mapping``, then drop self-loops and duplicate links."""
    for side, other_side in ("ab", "ba"):
        side_mapping = mapping.selectExpr(*keys, f"node AS {side}", "target")
        links = links.join(side_mapping, [*keys, side]).selectExpr(
            *keys, f"target AS {side}", other_side
        )
    return materialize_and_reset_stats(links.where("a != b").distinct())


def _resolve_roots(pointers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repeat pointer jumping until every pointer reaches a root, a node that points to itself."""
    pointers = materialize(pointers.selectExpr(*keys, *_POINTER_COLUMNS))
    while not pointers.where("NOT settled").isEmpty():
        pointers = materialize_and_reset_stats(_jump_pointers(pointers, pointers, keys))
    return pointers


def _jump_pointers(
    pointers: DataFrame, next_pointers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Advance each unresolved pointer to its target's target, looked up in ``next_pointers``."""
    next_pointers = next_pointers.selectExpr(
        *keys, "node AS target", "struct(target, hops, settled) AS onward"
    )
    advanced = (
        pointers.where("NOT settled")
        .join(next_pointers, [*keys, "target"])
        .selectExpr(
            *keys,
            "node",
            "onward.target",
            "hops + onward.hops AS hops",
            "onward.settled",
        )
    )
    return (
        pointers.where("settled").selectExpr(*keys, *_POINTER_COLUMNS).union(advanced)
    )
