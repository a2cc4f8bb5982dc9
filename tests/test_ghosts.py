"""Tests that the ghost expiry job uses a fixed number of state keys, regardless of zone and track count."""

from __future__ import annotations

from footfall.streaming.ghosts import GHOST_EXPIRIES, GhostExpiries
from tests.compare import sort_nulls_first, rows
from tests.made_up import at, event, zone
from tests.test_streaming import read_state_store, append_events


def test_tracks_sharing_state_key_stay_isolated_and_keep_key_across_restarts(
    stocked, settings
):
    settings({"spark.footfall.ghostGroups": 2})
    warehouse = stocked(
        zones=[zone(zone_id, ghost_timeout_minutes=10) for zone_id in range(10)]
    )
    tracks = list(
        enumerate(
            (track_id, zone_id)
            for zone_id in range(10)
            for track_id in (None, 0, 2**62 + 1)
        )
    )
    append_events(
        warehouse, *(event("enter", at(), *track, id=2**62 + n) for n, track in tracks)
    )
    GhostExpiries(warehouse).catch_up()
    assert len(read_state_store(GhostExpiries(warehouse))) == 2

    settings({"spark.footfall.ghostGroups": 7})
    append_events(
        warehouse, *(event("exit", at(600), *track) for _, track in tracks[::2])
    )
    append_events(
        warehouse, event("enter", at(), *tracks[1][1], id=2**62 + 1, weight=-1)
    )
    GhostExpiries(warehouse).catch_up(at(hours=1))
    expected = sort_nulls_first((2**62 + n, *track) for n, track in tracks[3::2])
    assert (
        rows(warehouse.read(GHOST_EXPIRIES), "enter_id", "track_id", "zone_id")
        == expected
    )
