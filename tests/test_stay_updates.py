"""Test that next-frame lookups for in-order frames are resolved within each time slice."""

from __future__ import annotations

from footfall.operators import stay_updates
from footfall.sources.tables import TRACKS
from footfall.streaming.footage import PROGRESS, ZoneTransitions
from tests.compare import rows
from tests.made_up import at, box, frame, make_dataframe, zone


def test_only_slice_boundary_frames_are_looked_up_and_stays_span_slices(
    spark, stocked, monkeypatch
):
    lookup_timestamps = []
    original_place_frames = stay_updates.place_frames

    def spy_place_frames(new_frames, known_frames):
        lookup_timestamps.extend(rows(new_frames, "frame_ts"))
        return original_place_frames(new_frames, known_frames)

    monkeypatch.setattr(stay_updates, "place_frames", spy_place_frames)
    footage_rows = [
        frame(at(n)) if n in (30, 120, 179) else box(at(n), 50, 50) for n in range(182)
    ]
    transitions = ZoneTransitions(stocked(zones=[zone()]))
    transitions.process(make_dataframe(spark, TRACKS, footage_rows), 0)
    assert lookup_timestamps == [(at(n),) for n in (0, 59, 60, 119, 120, 179, 180)]
    assert rows(transitions.events(), "event", "ts") == [
        *(("enter", at(n)) for n in (0, 31, 121, 180)),
        *(("exit", at(n)) for n in (30, 120, 179)),
    ]
    assert rows(transitions.recall(PROGRESS)) == [(1, at(180))]
