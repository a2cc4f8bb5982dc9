"""Split very long texts into segments to avoid holding all their words in memory at once."""

from __future__ import annotations

import re
from collections.abc import Iterator

SEGMENT_CHARS = 1 << 18

_WORD_END = re.compile(r"\S(?=[ \n])")


def split_into_segments(text: str) -> Iterator[str]:
    """Yield consecutive segments covering all of ``text``, split between a word and the space or newline after it.

    Words are never split, so a segment may exceed ``SEGMENT_CHARS`` to complete its last word.
    """
    start = 0
    while start < len(text):
        word_end = _WORD_END.search(text, start + SEGMENT_CHARS)
        stop = word_end.end() if word_end else len(text)
        yield text[start:stop]
        start = stop
