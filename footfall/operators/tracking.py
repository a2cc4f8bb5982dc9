"""Multi-object tracking: link bounding boxes into tracks and stitch track fragments into trajectories.

Both steps use the same approach: generate candidate pairs from neighbours only, link the mutual best matches,
and resolve the links into chains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns, geometry
from footfall.operators.footage import FRAME_KEY
from footfall.operators.graphs import chain_positions
from footfall.operators.ordered import footage_slice, hash_prefixed_keys, over
from footfall.operators.proximity import proximity_join
from footfall.operators.walks import NEAR_PIXELS, RUN_GAP, runs
from footfall.session import materialize

# Sentinel box number for rows that only mark the existence of a frame.
_NO_BOX = -(2**63)

_CORNERS = ("x1", "y1", "x2", "y2")
_LANE = ("camera_id", "time_slice")
_NODE = ("us", "number")
_PREVIOUS = ("previous_us", "previous_number")
_LINK = ("camera_id", *_PREVIOUS, *_NODE)


def retrack_boxes(
    frames: DataFrame,
    tracks: DataFrame,
    min_iou: float = 0.3,
    max_gap: timedelta = RUN_GAP,
) -> DataFrame:
    """Rebuild tracks from bounding boxes alone, using intersection over union (IoU) between consecutive frames.

    Two boxes are linked if each is the other's highest-IoU match. Every box is labelled with the first box of its
    chain (``start_ts, start_box_no``) and its position in the chain. An empty frame ends all chains.

    The boxes are shuffled once, by camera and time slice. The last ``max_gap`` of each slice is replicated into the
    next, so every frame is co-located with its possible predecessor and already sorted for chain resolution.
    """
    gap_us = clock.to_micros(max_gap)
    # Align slices to multiples of the gap, so that each row is needed by at most two slices.
    step = max(gap_us, 1)
    own_slice, next_slice = (
        footage_slice(tracks, f"({clock.floor_div('us', step)} + {offset}) * {step}L")
        for offset in (0, 1)
    )
    sorted_boxes = (
        tracks.select(*FRAME_KEY, "box_no", *_CORNERS)
        .unionByName(frames.select(*FRAME_KEY), allowMissingColumns=True)
        .selectExpr(
            "*",
            "unix_micros(frame_ts) AS us",
            f"coalesce(box_no, {_NO_BOX}L) AS number",
        )
        .selectExpr(
            "*",
            f"stack(2, {own_slice}, box_no IS NOT NULL, nullif({next_slice}, {own_slice}), false) AS (time_slice, is_due)",
        )
        .where("time_slice IS NOT NULL")
        .select(*_LANE, *_NODE, *_CORNERS, "is_due")
        .repartition(*_LANE)
        .sortWithinPartitions(*to_columns(*hash_prefixed_keys(*_LANE), *_NODE))
    )
    links = sorted_boxes.mapInPandas(
        _overlap_linker(min_iou, gap_us), ", ".join(f"{name} long" for name in _LINK)
    )
    return chain_positions(links).selectExpr(
        "camera_id",
        "timestamp_micros(us) AS frame_ts",
        "int(number) AS box_no",
        "timestamp_micros(start_us) AS start_ts",
        "int(start_number) AS start_box_no",
        "position",
    )


def _overlap_linker(
    min_iou: float, gap_us: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build a ``mapInPandas`` function that links each ``is_due`` box to its predecessor.

    A task holds one Arrow batch and two frames in memory at a time.
    """
    # Maximum horizontal distance between centres, in multiples of a box's own width, at which min_iou is reachable.
    radius_factor = (1 - min_iou) / (2 * min_iou) + 1e-6

    def find_best_matches(
        frame_idx: np.ndarray, corners: np.ndarray, offset: int
    ) -> np.ndarray:
        """Return each box's highest-IoU row index ``offset`` frames away, or -1. Ties go to the lowest index."""
        x1, y1, x2, y2 = corners
        area = (x2 - x1) * (y2 - y1)
        best_idx = np.full(len(frame_idx), -1)
        best_iou = np.full(len(frame_idx), float(min_iou))
        a = np.flatnonzero((x2 > x1) & (y2 > y1) & np.isfinite(area))
        # Complex keys sort by frame, then by centre x, so the boxes within the search radius form a contiguous range.
        keys = frame_idx[a] + 1j * (x1[a] / 2 + x2[a] / 2)
        radius = 1j * radius_factor * (x2[a] - x1[a])
        order = keys.argsort(kind="stable")
        sorted_idx, sorted_keys = a[order], keys[order]
        cursor = sorted_keys.searchsorted(keys + offset - radius)
        end = sorted_keys.searchsorted(keys + offset + radius, "right")
        while (has_more := cursor < end).any():
            a = a[has_more]
            cursor = cursor[has_more]
            end = end[has_more]
            b, cursor = sorted_idx[cursor], cursor + 1
            width = np.maximum(np.minimum(x2[a], x2[b]) - np.maximum(x1[a], x1[b]), 0)
            height = np.maximum(np.minimum(y2[a], y2[b]) - np.maximum(y1[a], y1[b]), 0)
            iou = width * height / (area[a] + area[b] - width * height)
            is_better = (iou > best_iou[a]) | (iou == best_iou[a]) & (
                (best_idx[a] < 0) | (b < best_idx[a])
            )
            best_idx[a[is_better]], best_iou[a[is_better]] = (
                b[is_better],
                iou[is_better],
            )
        return best_idx

    def flag_key_changes(pdf: pd.DataFrame, *columns: str) -> np.ndarray:
        return np.append(
            True, np.any([np.diff(pdf[name]) != 0 for name in columns], axis=0)
        )

    def build_links(pdf: pd.DataFrame) -> pd.DataFrame:
        # Skip a frame index at each camera or slice boundary and long gap, so that no match can cross it.
        is_break = flag_key_changes(pdf, *_LANE) | np.append(
            True, np.diff(pdf["us"]) > gap_us
        )
        frame_idx = np.cumsum(np.where(is_break, 2, flag_key_changes(pdf, "us")))
        prev_match, next_match = (
            find_best_matches(frame_idx, pdf[list(_CORNERS)].to_numpy(float).T, offset)
            for offset in (-1, 1)
        )
        output_idx = np.flatnonzero(pdf["is_due"])
        is_chain_start = (prev_match[output_idx] < 0) | (
            next_match[prev_match[output_idx]] != output_idx
        )
        links = {
            name: pdf[name].to_numpy()[output_idx] for name in ("camera_id", *_NODE)
        }
        for name, prev_name in zip(_NODE, _PREVIOUS, strict=True):
            links[prev_name] = pd.arrays.IntegerArray(
                pdf[name].to_numpy()[prev_match[output_idx]], is_chain_start
            )
        return pd.DataFrame(links)[list(_LINK)]

    def link_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield links per batch. A batch may end mid-frame, so its last two frames are carried over to the next."""
        carryover = []
        for batch in batches:
            pdf = pd.concat([*carryover, batch], ignore_index=True)
            pdf = pdf[flag_key_changes(pdf, *_LANE, *_NODE)]
            frame_idx = np.cumsum(flag_key_changes(pdf, *_LANE, "us"))
            if frame_idx[-1] > 1:
                yield build_links(pdf[frame_idx < frame_idx[-1]])
            carryover = [
                pdf.assign(is_due=pdf["is_due"] & (frame_idx == frame_idx[-1]))[
                    frame_idx >= frame_idx[-1] - 1
                ]
            ]
        yield from map(build_links, carryover)

    return link_batches


def track_boxes(frames: DataFrame, boxes: DataFrame, min_frames: int = 3) -> DataFrame:
    """Add a ``track_id`` to detected boxes. It is a hash of the track's start, so it is deterministic across reruns.

    Tracks shorter than ``min_frames`` consecutive frames are likely noise. They get a null id and produce no events.
    """
    chains = retrack_boxes(frames, boxes).selectExpr(
        *FRAME_KEY,
        "box_no",
        "position",
        "shiftrightunsigned(xxhash64(start_ts, start_box_no), 1) AS chain",
    )
    confirmed = chains.where(f"position = {min_frames}").selectExpr(
        "chain", "camera_id", "chain AS track_id"
    )
    track_ids = chains.join(confirmed, ["chain", "camera_id"], "left").selectExpr(
        *FRAME_KEY, "box_no", "track_id"
    )
    return boxes.join(track_ids, [*FRAME_KEY, "box_no"])


def stitch_tracks(
    tracks: DataFrame,
    max_gap: timedelta = timedelta(seconds=2),
    radius: float = NEAR_PIXELS,
) -> DataFrame:
    """Stitch runs that the tracker gave different ids into one trajectory per person.

    A run's candidate predecessors ended within ``max_gap`` before its start and within ``radius`` pixels of it.
    Mutual nearest neighbours are linked. Every run is labelled with the first run of its chain and its position in it.
    """
    gap_us = clock.to_micros(max_gap)
    track_runs = materialize(
        runs(tracks).selectExpr(
            "camera_id",
            "unix_micros(first_ts) AS us",
            "track_id AS number",
            "struct(first_x AS x, first_y AS y) AS found",
            "struct(last_x AS x, last_y AS y, unix_micros(last_ts) AS us) AS lost",
        )
    )
    starts = track_runs.selectExpr(
        "camera_id", *_NODE, "found", f"us div {gap_us}L AS moment"
    )
    ends = track_runs.selectExpr(
        "camera_id",
        "us AS previous_us",
        "number AS previous_number",
        "lost",
        f"explode(sequence(lost.us div {gap_us}L, (lost.us + {gap_us}L) div {gap_us}L)) AS moment",
    )
    candidates = (
        proximity_join(
            ends,
            starts,
            ["moment", "camera_id"],
            origin=("lost.x", "lost.y"),
            reach=(f"{radius}D", f"{radius}D"),
            target=("found.x", "found.y"),
            cell_size=4 * radius,
        )
        .where(f"us > lost.us AND us <= lost.us + {gap_us}L")
        .selectExpr(
            *_LINK,
            f"{geometry.squared_distance('lost.x', 'lost.y', 'found.x', 'found.y')} AS jump",
        )
        .where(f"jump <= {radius * radius}D")
    )
    return _chain_mutual_matches(starts, candidates, "jump").selectExpr(
        "camera_id",
        "number AS track_id",
        "timestamp_micros(us) AS first_ts",
        "start_number AS person_track_id",
        "timestamp_micros(start_us) AS person_first_ts",
        "position",
    )


def _chain_mutual_matches(
    nodes: DataFrame, candidates: DataFrame, cost_column: str
) -> DataFrame:
    """Link candidate pairs that are mutual best matches by lowest ``cost_column``, and resolve them into chains.

    Each node, even if duplicated, is unioned in as a fallback ranked after its candidates, which leaves exactly one
    row per node without a join. The same shuffle co-locates each time slice's nodes for chain resolution.
    """
    forward_window = over(
        hash_prefixed_keys("camera_id", *_PREVIOUS), [cost_column, *_NODE]
    )
    backward_window = over(
        [*hash_prefixed_keys("camera_id", "time_slice"), *_NODE],
        [f"{cost_column} NULLS LAST", *_PREVIOUS],
    )
    return chain_positions(
        candidates.selectExpr("*", f"row_number() {forward_window} = 1 AS is_chosen")
        .unionByName(nodes.selectExpr("camera_id", *_NODE), allowMissingColumns=True)
        .selectExpr("*", f"{footage_slice(nodes, 'us')} AS time_slice")
        .repartition("camera_id", "time_slice")
        .selectExpr("*", f"row_number() {backward_window} AS choice")
        .where("choice = 1")
        .selectExpr(
            "camera_id",
            *_NODE,
            *(f"IF(is_chosen, {name}, NULL) AS {name}" for name in _PREVIOUS),
        )
    )
