"""Encode texts to token ids using a ``tokenizers`` file, with a cache of previously encoded words."""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain, islice
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from footfall.llm.segments import split_into_segments

ID_BYTES = 4

# Cache size limit per Python worker; enough for about a million words.
REMEMBERED_BYTES = 40 * 1024 * 1024

# Each batch requires a scan of the word cache and several times its own size in working memory.
PORTION_CHARS = 1 << 20

_MAX_CHUNKS = 4096
_WORD_IDS = pa.schema({"word": pa.string(), "ids": pa.binary()})

# Byte-level vocabularies map printable bytes to their Latin-1 characters and the rest, in order, to U+0100 onwards.
_UNPRINTABLE = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
BYTE_SPELLING = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# Matches anything but Latin, Cyrillic and common punctuation, which are normalized and stable across Unicode versions.
UNSETTLED = re.compile(
    r"[^\t\n\r -~\xa0-\U0000024f\U00000400-\U0000045f\U00002010-\U00002027]"
)

# Pipeline config of the lower-casing tokenizers whose pre-tokenization can be reproduced without the library.
_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_CUTTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_find_words = regex.compile(_WORD).findall


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled.

    It is single-threaded by default because Spark manages parallelism.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def id_bytes(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def in_vocabulary_spelling(pre_token: str) -> str:
    """Map a pre-token's UTF-8 bytes to the characters that represent them in a byte-level vocabulary."""
    return codecs.charmap_decode(pre_token.encode(), "strict", BYTE_SPELLING)[0]


class Encoder:
    """Produces the same ids as the tokenizer, without adding special tokens. The file is read on the driver.

    When pre-tokenization can be reproduced exactly, each distinct word is tokenized once and cached. All other
    text falls back to the ``tokenizers`` library.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._special = [token["content"] for token in config["added_tokens"]]
        self._knows_words = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_CUTTERS
            and not any(token["normalized"] for token in config["added_tokens"])
        )

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Return the packed token ids of each text. Batching texts is much faster than one call per text."""
        if not self._knows_words:
            return list(map(self._by_library, texts))
        segments_by_text = [list(split_into_segments(text)) for text in texts]
        encoded = chain.from_iterable(
            map(self._by_words, _batch_texts(chain.from_iterable(segments_by_text)))
        )
        return [
            b"".join(islice(encoded, len(segments))) for segments in segments_by_text
        ]

    def _by_words(self, texts: list[str]) -> list[bytes]:
        fallback = [
            bool(UNSETTLED.search(text))
            or any(token in text for token in self._special)
            for text in texts
        ]
        lowercased = pa.array(
            [
                "" if skip else text.lower()
                for text, skip in zip(texts, fallback, strict=True)
            ]
        )
        encoded = self._known.joined_ids(
            pc.ascii_split_whitespace(lowercased)
        ).to_pylist()
        return [
            self._by_library(text) if skip else ids
            for text, skip, ids in zip(texts, fallback, encoded, strict=True)
        ]

    def _by_library(self, text: str) -> bytes:
        return id_bytes(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(self._definition)

    @cached_property
    def _known(self) -> _WordTokenCache:
        return _WordTokenCache(self._tokenizer)


class _WordTokenCache:
    """A size-bounded, lazily populated cache of token ids for whitespace-delimited strings.

    Entries are stored in an Arrow table, which is far smaller than a dictionary and supports vectorized lookups.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._merge = tokenizer.model.tokenize
        self._table = _WORD_IDS.empty_table()

    def joined_ids(self, word_lists: pa.ListArray) -> pa.Array:
        """Return the concatenated token ids for each list of whitespace-free strings."""
        words = word_lists.flatten()
        unique_words = words.unique()
        lookup = self._table.filter(pc.is_in(self._table["word"], unique_words))
        cache_misses = unique_words.filter(
            pc.invert(pc.is_in(unique_words, lookup["word"]))
        )
        lookup = pa.concat_tables([lookup, *self._learn(cache_misses.to_pylist())])
        ids = lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _learn(self, cache_misses: list[str]) -> Iterator[pa.Table]:
        """Encode and cache the missing strings, yielding the new entries.

        Single words are tokenized directly. Compounds, such as a word and a comma, concatenate the ids of their parts.
        """
        splits = (
            (text, _find_words(text)) for text in cache_misses if not text.isalpha()
        )
        compounds = {text: words for text, words in splits if words != [text]}
        if single_words := [word for word in cache_misses if word not in compounds]:
            tokenized = map(self._merge, map(in_vocabulary_spelling, single_words))
            yield self._remember(
                single_words,
                [id_bytes([token.id for token in tokens]) for tokens in tokenized],
            )
        if compounds:
            parts = pa.array(list(compounds.values()), pa.list_(pa.string()))
            yield self._remember(list(compounds), self.joined_ids(parts))

    def _remember(self, words: list[str], ids: Sequence[bytes] | pa.Array) -> pa.Table:
        new_entries = pa.table([words, ids], schema=_WORD_IDS)
        if (
            self._table.get_total_buffer_size() > REMEMBERED_BYTES
            or self._table["word"].num_chunks > _MAX_CHUNKS
        ):
            self._table = _WORD_IDS.empty_table()
        self._table = pa.concat_tables([self._table, new_entries])
        return new_entries


def _batch_texts(texts: Iterable[str]) -> Iterator[list[str]]:
    """Group consecutive texts into batches of about ``PORTION_CHARS`` characters."""
    batch, n_chars = [], 0
    for text in texts:
        batch.append(text)
        n_chars += len(text)
        if n_chars >= PORTION_CHARS:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch
