"""Tests that token counts and IDs match those of the tokenizers library."""

from __future__ import annotations

import json
import random
import sys

import pytest
from tokenizers import Tokenizer

from footfall.llm import segments, token_ids
from footfall.llm.queries import COUNTING_VOCABULARY, PACKING_VOCABULARY
from footfall.llm.token_counts import TokenCounter, count_tokens, whole_tokens
from footfall.llm.token_ids import UNSETTLED, Encoder, id_bytes, resolve_tokenizer_path
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2028\u3000\u180e\u200b\0",
    *(
        " ",
        " ",
        "the",
        "The",
        "'s",
        "'LL",
        "12",
        "½",
        ".",
        "!?",
        "é",
        "e\u0301",
        "\u0301",
        "ΟΔΟΣ",
        "İ",
        "文字",
    ),
    *("\U0001f600", "\U00011f04", "\U00016d43", "\U000323b0"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|"),
]


def make_edge_case_texts() -> list[str]:
    """Generate random texts from whitespace, marks, newer Unicode scripts, special tokens and arbitrary code points."""
    rng = random.Random(1)
    unicode_sample = [
        chr(code)
        for code in range(0, sys.maxunicode, 97)
        if not 0xD800 <= code < 0xE000
    ]
    stable_chars = [
        chr(code) for code in range(0x3000) if not UNSETTLED.match(chr(code))
    ]
    return [
        "".join(rng.choices(parts, k=rng.randrange(16)))
        for parts in (FRAGMENTS, unicode_sample, stable_chars) * 1500
    ]


def reference_token_ids(vocabulary: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("segment_chars", [1, 1000])
def test_token_counts_match_reference(monkeypatch, segment_chars):
    monkeypatch.setattr(segments, "SEGMENT_CHARS", segment_chars)
    counter = TokenCounter.from_file(resolve_tokenizer_path(COUNTING_VOCABULARY))
    texts = make_edge_case_texts()
    assert [counter.count(text)[0] for text in texts] == list(
        map(len, reference_token_ids(COUNTING_VOCABULARY, texts))
    )
    assert counter.count("The house is red.") == (5, 5)


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, COUNTING_VOCABULARY])
def test_token_ids_match_reference(monkeypatch, vocabulary):
    monkeypatch.setattr(segments, "SEGMENT_CHARS", 9)
    encoder = Encoder(resolve_tokenizer_path(vocabulary))
    texts = make_edge_case_texts()
    assert encoder.encode(texts) == list(
        map(id_bytes, reference_token_ids(vocabulary, texts))
    )
    assert encoder.encode([]) == []


@pytest.mark.parametrize("remembered_bytes", [0, 5000, 1 << 20])
def test_token_ids_are_independent_of_cache_size(monkeypatch, remembered_bytes):
    monkeypatch.setattr(token_ids, "REMEMBERED_BYTES", remembered_bytes)
    monkeypatch.setattr(token_ids, "PORTION_CHARS", 200)
    monkeypatch.setattr(segments, "SEGMENT_CHARS", 9)
    encoder = Encoder(resolve_tokenizer_path(PACKING_VOCABULARY))
    texts = [*make_edge_case_texts(), make_random_text(1, 500)] * 2
    assert encoder.encode(texts) == list(
        map(id_bytes, reference_token_ids(PACKING_VOCABULARY, texts))
    )


def test_whole_tokens_excludes_tokens_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    model = dict(
        type="BPE", vocab=vocabulary, merges=[["b", "c"], ["a", "b"], ["ab", "c"]]
    )
    assert whole_tokens(json.dumps(dict(model=model))) == vocabulary.keys() - {"abc"}


def test_token_counter_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level"):
        TokenCounter.from_file(resolve_tokenizer_path(PACKING_VOCABULARY))


@pytest.mark.parametrize("docs", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_counts_tokens_for_every_row(spark, docs):
    texts = [text or "" for _, text in docs]
    tokenized_docs = zip(
        docs, texts, reference_token_ids(COUNTING_VOCABULARY, texts), strict=True
    )
    expected = sort_nulls_first(
        (doc_id, len(text.encode()), len(ids), "extra")
        for (doc_id, _), text, ids in tokenized_docs
    )
    counts_df = count_tokens(
        documents(spark, docs), resolve_tokenizer_path(COUNTING_VOCABULARY)
    )
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens", "_work") == expected
