"""Online detection of squares (tandem repeats) using a suffix automaton that tracks each substring's last end position.

The states on the suffix-link path from the newest state represent exactly the suffixes of the words read so far. Each
is labelled with its last end position, and every new word updates all of these labels. A link-cut forest (Sleator and
Tarjan, 1983) stores each path of states with the same label as one splay tree, so a word takes amortized logarithmic
time even when the suffix links form a long chain, as they do in periodic text.
"""

from __future__ import annotations

from array import array
from collections.abc import Hashable, Iterator, MutableSequence, Sequence

# The initial state (the empty string). It is not part of the forest, where its index is the null node sentinel.
_START = 0

# Lists are faster to read than packed arrays, but above this many states memory usage matters more.
_MAX_LISTED_STATES = 1 << 16

_Numbers = MutableSequence[int]


def find_leading_squares(words: Sequence[Hashable]) -> Iterator[tuple[int, int]]:
    """Yield ``(end, period)`` for the leading square of each maximal repetition, by ascending ``end`` (exclusive).

    If the longest suffix on a path with one label has ``length`` words, exactly that many words before its previous
    end position match those before the current one. If the two positions are at most ``length`` apart, their distance
    is the smallest period of a repetition. It equals ``length`` exactly when the repetition becomes a square.
    """
    max_states = 2 * len(words) + 1
    zero = [0] if max_states <= _MAX_LISTED_STATES else array("I", [0])
    length = zero * max_states
    link = zero * max_states
    last_end = zero * max_states
    # Each splay tree is ordered by suffix length. Its root stores the last end position and the path-parent pointer.
    left = zero * max_states
    right = zero * max_states
    parent = zero * max_states
    path_parent = zero * max_states
    # Until a suffix link points to it, a prefix state has one implicit transition, on the next word of the text.
    transitions: list[dict | None] = [{}] + [None] * (max_states - 1)
    last_allocated = len(words)

    for end, word in enumerate(words, 1):
        # State ``end`` represents the current prefix; indices above ``len(words)`` are reserved for clones.
        state = link[end - 1]
        while (
            target := transitions[state].setdefault(word, end)
        ) == end and state != _START:
            state = link[state]
        if target == end:
            target = _START
        elif length[target] > length[state] + 1:
            clone = last_allocated = last_allocated + 1
            length[clone], link[clone] = length[state] + 1, link[target]
            transitions[clone] = (
                transitions[target].copy()
                if transitions[target]
                else {words[target]: target + 1}
            )
            while transitions[state][word] == target:
                transitions[state][word], state = clone, link[state]
            # The clone has the same end positions as the original so far, so insert it just above on the same path.
            if left_child := left[target]:
                left[clone], parent[left_child] = left_child, clone
            left[target], parent[clone], link[target] = clone, target, clone
            target = clone
        elif not transitions[target]:
            transitions[target] = {words[target]: target + 1}
        length[end], link[end] = end, target

        path_root, state = end, target
        while state != _START:
            old_root = _splay(state, left, right, parent) if parent[state] else state
            prev_end = last_end[old_root]
            next_state = path_parent[old_root]
            if end - prev_end == length[state]:
                yield end, end - prev_end
            if right_child := right[state]:
                parent[right_child], path_parent[right_child], last_end[right_child] = (
                    0,
                    state,
                    prev_end,
                )
            right[state], parent[path_root] = path_root, state
            path_root, state = state, next_state
        last_end[path_root], path_parent[path_root] = end, _START


def _splay(node: int, left: _Numbers, right: _Numbers, parent: _Numbers) -> int:
    """Splay ``node`` to the root of its tree and return the previous root."""
    old_root = node
    while parent_node := parent[node]:
        grandparent = parent[parent_node]
        old_root = grandparent or parent_node
        if grandparent:
            _rotate(
                (
                    parent_node
                    if (left[grandparent] == parent_node) == (left[parent_node] == node)
                    else node
                ),
                left,
                right,
                parent,
            )
        _rotate(node, left, right, parent)
    return old_root


def _rotate(node: int, left: _Numbers, right: _Numbers, parent: _Numbers) -> None:
    parent_node = parent[node]
    grandparent = parent[parent_node]
    if left[parent_node] == node:
        inner_child = left[parent_node] = right[node]
        right[node] = parent_node
    else:
        inner_child = right[parent_node] = left[node]
        left[node] = parent_node
    parent[inner_child], parent[parent_node], parent[node] = (
        parent_node,
        node,
        grandparent,
    )
    if grandparent:
        (left if left[grandparent] == parent_node else right)[grandparent] = node
