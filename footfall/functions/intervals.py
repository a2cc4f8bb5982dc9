"""Hierarchical binning that turns a point-in-interval range join into an equi-join, for intervals of any length.

Bins at each level are eight times as wide as at the previous one. An interval is binned by its start, at the first
level whose bin width is at least its duration. It can therefore contain a timestamp only if it is in that timestamp's
bin, the preceding bin, or the single overflow bin for intervals that are open-ended or too long for any level.
"""

from __future__ import annotations

from footfall.functions import clock

_ROWS, _GROWTH = 4, 8


def interval_bin(start_ts: str, end_ts: str, min_width: int) -> str:
    """Return the bin id of ``[start_ts, end_ts]``. ``min_width`` is the smallest bin width in microseconds."""
    duration = clock.micros_between(start_ts, end_ts)
    start = f"unix_micros({start_ts})"
    cases = (
        f"WHEN {duration} <= {min_width * _GROWTH**level}L THEN {_bin_id(start, level, min_width)}"
        for level in range(_ROWS)
    )
    return f"CASE {' '.join(cases)} ELSE {_ROWS}L END"


def candidate_bins(ts: str, min_width: int) -> str:
    """Return the nine bin ids whose intervals may contain ``ts``, or only the overflow bin if ``ts`` is null."""
    bin_ids = (
        _bin_id(f"unix_micros({ts})", level, min_width, lag)
        for level in range(_ROWS)
        for lag in (0, 1)
    )
    return f"IF({ts} IS NULL, array({_ROWS}L), array({_ROWS}L, {', '.join(bin_ids)}))"


def _bin_id(us: str, level: int, min_width: int, lag: int = 0) -> str:
    return f"({clock.floor_div(us, min_width * _GROWTH**level)} - {lag}) * 10 + {level}"
