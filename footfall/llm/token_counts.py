"""Exact token counts for byte-level BPE, with a fast path that skips merges for single-token words."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from itertools import filterfalse
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from footfall.llm.runtime import map_texts
from footfall.llm.segments import split_into_segments
from footfall.llm.token_ids import (
    BYTE_SPELLING,
    UNSETTLED,
    in_vocabulary_spelling,
    load_tokenizer,
)

# The pre-tokenization pattern of byte-level tokenizers. Merges never cross pre-token boundaries.
PRE_TOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

PRE_TOKEN_CACHE_SIZE = 750_000

_CHAR_TO_BYTE = {ord(character): byte for byte, character in enumerate(BYTE_SPELLING)}


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for the full ``text``, and ``n_whole``, the number of fast-path tokens.

    Counts match the tokenizer's output without added BOS/EOS tokens, truncation or padding. A special token that
    appears in the text counts as one token. Null text is treated as empty. Rows are processed independently, without
    a shuffle, so duplicates and nulls in other columns have no effect, and empty input returns no rows. Very long
    texts are processed in segments. Existing columns with the same names as the three outputs are overwritten.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter.from_file(tokenizer_path)
    )
    with_counts = map_texts(
        docs,
        "text",
        "n_tokens long, n_whole long",
        lambda text: counter.value.count(text),
    )
    return with_counts.withColumn(
        "n_bytes", F.expr("bigint(coalesce(octet_length(text), 0))")
    )


@dataclass
class TokenCounter:
    """Counts tokens using a tokenizer definition and lookups precomputed before the job runs."""

    definition: str
    whole: frozenset[str]
    special: re.Pattern
    disputed: re.Pattern

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        """Build a counter from a tokenizer file.

        Raises ``ValueError`` unless it is a plain byte-level BPE, the only type for which the fast path is exact.
        """
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without normalisation"
            )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        special_pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        return cls(
            definition, whole_tokens(definition), special_pattern, disputed_characters()
        )

    def count(self, text: str | None) -> tuple[int, int]:
        """Return the total token count and the fast-path count (single-token pre-tokens and special tokens)."""
        parts = self.special.split(text or "")
        n_whole, n_merged = len(parts) - 1, 0
        for part in parts:
            for segment in split_into_segments(part):
                if UNSETTLED.search(segment) and self.disputed.search(segment):
                    n_merged += len(
                        self._tokenizer.encode(segment, add_special_tokens=False)
                    )
                    continue
                pre_tokens = PRE_TOKEN_PATTERN.findall(segment, concurrent=False)
                to_merge = list(filterfalse(self.whole.__contains__, pre_tokens))
                n_whole += len(pre_tokens) - len(to_merge)
                n_merged += sum(map(self._merged_length, to_merge))
        return n_whole + n_merged, n_whole

    @cached_property
    def _tokenizer(self):
        return load_tokenizer(self.definition)

    @cached_property
    def _merged_length(self) -> Callable[[str], int]:
        tokenize = self._tokenizer.model.tokenize

        @lru_cache(PRE_TOKEN_CACHE_SIZE)
        def count_bpe_tokens(pre_token: str) -> int:
            return len(tokenize(in_vocabulary_spelling(pre_token)))

        return count_bpe_tokens


@lru_cache(4)
def whole_tokens(definition: str) -> frozenset[str]:
    """Return the vocabulary strings that encode to a single token, verified by running BPE on each.

    Vocabulary membership is not sufficient: a higher-priority merge can group a string's bytes differently.
    """
    tokenizer = load_tokenizer(definition)
    tokenize = tokenizer.model.tokenize
    single_tokens = (
        entry
        for entry in tokenizer.get_vocab(with_added_tokens=False)
        if len(tokenize(entry)) == 1
    )
    # Entries with incomplete UTF-8 sequences decode to lone surrogates, which never occur in input text.
    return frozenset(
        entry.translate(_CHAR_TO_BYTE)
        .encode("latin-1")
        .decode(errors="surrogateescape")
        for entry in single_tokens
    )


@cache
def disputed_characters() -> re.Pattern:
    """Return a pattern matching characters that ``regex`` and ``tokenizers`` classify differently.

    The two libraries use different Unicode versions. Text containing such a character falls back to the tokenizer.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    # Planes 4 to 13 are unassigned in every version, and private-use and surrogate code points never change.
    candidates = regex.sub(r"[\U00040000-\U000DFFFF\p{Co}\p{Cs}]+", "", all_chars)
    mismatches: set[str] = set()
    for char_class in (r"\p{L}", r"\p{N}", r"\s"):
        tokenizer_matches = Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
            candidates
        )
        mismatches |= set(tokenizer_matches).symmetric_difference(
            regex.findall(char_class, candidates)
        )
    code_points = set(map(ord, mismatches))
    starts, ends = (
        sorted(code for code in code_points if code + step not in code_points)
        for step in (-1, 1)
    )
    ranges = "".join(
        rf"\U{start:08x}-\U{end:08x}" for start, end in zip(starts, ends, strict=True)
    )
    return re.compile(f"[{ranges}]" if ranges else r"\A(?!)")


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        model.get("type") == "BPE"
        and not model.get("dropout")
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
