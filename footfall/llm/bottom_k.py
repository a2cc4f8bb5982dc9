"""Document fingerprints as bottom-k sketches: the ``k`` smallest hashes of a text's distinct word shingles.

A sketch is a uniform sample of the shingles, drawn consistently across texts (Broder, 1997). Sketches are mergeable:
a long text is sketched segment by segment, and a whole source from its documents' sketches. Jaccard similarity,
containment and cardinality can then be estimated without the original texts.

A sketch is an ascending ``array<long>`` of hashes from 0 to 2^63 - 1. One with fewer than ``k`` hashes holds its whole
set, so estimates from such sketches are exact. Sketches that are used together must have the same ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import segments
from footfall.llm.runtime import bottom_k_by_hash, map_texts

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_HASH_RANGE = 2**63
_HEX_DIGITS = 16

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, *_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def sketch_documents(
    docs: DataFrame,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    **text_columns: str,
) -> DataFrame:
    """Add a ``sketch`` of the full ``text`` column, or one sketch per ``name=column`` pair if any are given.

    Text is case-folded and split on ASCII whitespace. A text shorter than a shingle counts as one shingle. Null, empty
    or blank text yields an empty sketch. Long texts are processed in segments with bounded memory, even if they are a
    single word. Rows are processed independently with no shuffle, so duplicates, null ids and empty tables pass
    through. An input column with the same name as a sketch column is overwritten.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "A sketch needs room for two hashes, and a shingle needs a word"
        )
    for output_col, input_col in (text_columns or {"sketch": "text"}).items():
        docs = map_texts(
            docs,
            input_col,
            f"`{output_col}` array<long>",
            lambda text: (sketch(text, k, shingle_words),),
        )
    return docs


def sketch(
    text: str | None, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute a text's sketch by merging those of its segments, which overlap by ``shingle_words - 1`` words."""
    min_hashes = np.empty(0, np.int64)
    word_hashes = np.empty(0, np.uint64)
    for segment_hashes in _hash_words(text or ""):
        word_hashes = np.concatenate(
            [
                word_hashes[max(0, len(word_hashes) - shingle_words + 1) :],
                segment_hashes,
            ]
        )
        if len(word_hashes) >= shingle_words:
            min_hashes = _bottom_k_distinct(
                np.concatenate(
                    [min_hashes, _hash_shingles(word_hashes, shingle_words)]
                ),
                k,
            )
    return (
        min_hashes
        if len(min_hashes) or not len(word_hashes)
        else _hash_shingles(word_hashes, len(word_hashes))
    )


def merge_sketches(sketches: DataFrame, *keys: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Group by ``keys`` and merge each group's sketches into one ``sketch``, for example per source or per book.

    Null keys are grouped like any other, and a null sketch is treated as empty. No task collects more than a small
    multiple of ``k`` hashes per key, so skewed keys are safe.
    """
    hashes = sketches.select(
        F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
    )
    min_hashes = bottom_k_by_hash(hashes, "key", "hash", k)
    return (
        min_hashes.groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )


def union(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two sketched sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def estimate_cardinality(hashes: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate a sketched set's cardinality: unbiased, with a relative standard error of ``1 / sqrt(k - 2)``."""
    sampling_fraction = (F.get(hashes, k - 1).cast("double") + 1) / float(_HASH_RANGE)
    return F.coalesce((k - 1) / sampling_fraction, F.array_size(hashes).cast("double"))


def estimate_jaccard(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sets, from 0 to 1. Two empty sets have similarity 1."""
    return _intersection_ratio(F.array_union(a, b), a, b, k)


def estimate_containment(
    query: Column | str, reference: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` contained in ``reference``, from 0 to 1. An empty ``query`` yields 1.

    The result is null if ``query`` is so much smaller that none of its hashes fall in the range ``reference`` samples.
    """
    return _intersection_ratio(query, query, reference, k)


def to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a fingerprint string with 16 hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")),
            "",
        )
    )


def from_hex(fingerprint: Column | str) -> Column:
    """Decode a fingerprint string into a sketch. The inverse of :func:`to_hex`."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda digits: F.conv(digits, 16, 10).cast("long"))


def _intersection_ratio(
    base_hashes: Column | str, a: Column | str, b: Column | str, k: int
) -> Column:
    """Return the fraction of ``base_hashes`` in both sketches, up to the lower k-th hash, where both are complete."""
    threshold = F.least(F.get(a, k - 1), F.get(b, k - 1), F.lit(_HASH_RANGE - 1))
    sample_size = F.array_size(F.filter(base_hashes, lambda value: value <= threshold))
    ratio = F.try_divide(F.array_size(F.array_intersect(a, b)), sample_size)
    return F.coalesce(ratio, F.when(F.array_size(base_hashes) == 0, 1.0))


def _hash_words(text: str) -> Iterator[np.ndarray]:
    """For each segment of a text, yield the hashes of the words that end in it.

    Uses tabulation hashing: a word's hash is the sum of one pseudo-random value per (position, byte) pair. A segment
    can therefore end mid-word, in which case the partial hash and length carry over to the next segment.
    """
    partial_hash = partial_length = 0
    for start in range(0, len(text), segments.SEGMENT_CHARS):
        stop = start + segments.SEGMENT_CHARS
        data = np.frombuffer(f" {text[start:stop].casefold()} ".encode(), np.uint8)
        in_word = _IS_WORD_BYTE.take(data)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        word_bytes = data[in_word]
        lengths = boundaries[1::2] - boundaries[::2]
        offsets = lengths.cumsum() - lengths
        positions = np.arange(1, len(word_bytes) + 1) - offsets.repeat(lengths)
        if partial_length:
            positions[: lengths[0]] += partial_length
        hashes = np.add.reduceat(
            _mix_bits((positions << 8 | word_bytes).view(np.uint64) * _GOLDEN), offsets
        )
        if partial_length:
            hashes[:1] += partial_hash
        ends_mid_word = (
            stop < len(text) and in_word[-2] and not text[stop].encode().isspace()
        )
        partial_hash, partial_length = (
            (hashes[-1], positions[-1]) if ends_mid_word else (0, 0)
        )
        yield hashes[:-1] if ends_mid_word else hashes


def _hash_shingles(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    hashes = np.zeros(len(word_hashes) - shingle_words + 1, np.uint64)
    for offset in range(shingle_words):
        hashes *= _GOLDEN
        hashes += word_hashes[offset : offset + len(hashes)]
    return (_mix_bits(hashes) >> 1).view(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    return values ^ values >> 31


def _bottom_k_distinct(hashes: np.ndarray, k: int) -> np.ndarray:
    hashes.sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_first_occurrence][:k].copy()
