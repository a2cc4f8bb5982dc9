"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.runtime import bottom_k_by_hash, map_texts
from footfall.llm.sampling import collect_sampled_texts, build_text_index
from footfall.llm.segments import split_into_segments
from footfall.session import materialize_and_reset_stats

UNDETERMINED = "und"
MIN_MARGIN = 0.01

MAX_LANGUAGES = 256
DOCS_PER_LANGUAGE = 500
BYTES_PER_LANGUAGE = 1024 * 1024
DICTIONARY_BYTES = 64 * 1024

# Compress texts in independent blocks. Otherwise a long text would match against itself instead of the dictionary.
BLOCK_BYTES = 1024

# Without compressible padding, a very short block is stored uncompressed regardless of the dictionary.
_PADDING = bytes(32)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A raw-content zstd dictionary for each language. Ties in compressed size go to the language listed first."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(cls, examples: Iterable[tuple[str, str]]) -> LanguageModel:
        """Build each language's dictionary from the words with the highest document frequency.

        The most frequent words are placed last, where back-references are cheapest to encode.
        """
        doc_freqs: dict[str, Counter[bytes]] = defaultdict(Counter)
        for text, language in examples:
            doc_freqs[language].update(
                sorted({word for words in _tokenize_in_chunks(text) for word in words})
            )
        vocabs = {
            language: reversed(doc_freqs[language].most_common())
            for language in sorted(doc_freqs)
        }
        return cls(
            {
                lang: _join_words(word for word, _ in vocab)[-DICTIONARY_BYTES:]
                for lang, vocab in vocabs.items()
            }
        )

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the language with the smallest compressed size and its relative margin over the runner-up."""
        if not (self.dictionaries and text and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        sizes = dict.fromkeys(self.dictionaries, 0)
        for content in map(_join_words, _tokenize_in_chunks(text)):
            blocks = [
                content[start : start + BLOCK_BYTES] + _PADDING
                for start in range(0, len(content), BLOCK_BYTES)
            ]
            for language, compressor in self._compressors.items():
                sizes[language] += sum(map(len, map(compressor.compress, blocks)))
        best, *others = sorted(sizes, key=sizes.get)
        return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters.from_level(
            5,
            source_size=BLOCK_BYTES,
            dict_size=DICTIONARY_BYTES,
            min_match=4,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        compressors = {}
        for language, content in self.dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors[language] = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )
        return compressors


def train(
    docs: DataFrame,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    bytes_per_language: int = BYTES_PER_LANGUAGE,
) -> LanguageModel:
    """Build dictionaries from the rows of ``docs`` whose ``text`` and ``lang`` are not null.

    Regardless of its frequency, each language is trained on a sample of distinct, untruncated texts, capped at
    ``docs_per_language`` texts and ``bytes_per_language`` bytes. Raises ``ValueError`` if ``lang`` has more than
    ``MAX_LANGUAGES`` distinct values.
    """
    labelled_df = materialize_and_reset_stats(
        build_text_index(docs.filter("lang IS NOT NULL"), "lang").withColumnRenamed(
            "lang", "label"
        )
    )
    sample_df = materialize_and_reset_stats(
        bottom_k_by_hash(labelled_df, "label", "digest", docs_per_language)
    )
    if sample_df.select("label").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageModel.fit(collect_sampled_texts(docs, sample_df, bytes_per_language))


def identify(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict the language of each full text, adding ``lang_pred``, ``score`` and ``rejected`` columns.

    ``score`` is the margin over the runner-up, from 0 to 1. Rows scoring below ``min_margin`` are flagged as
    ``rejected`` but keep their prediction. Ties are broken alphabetically. Texts that are null or have no letters are
    rejected as ``und`` with score 0, as is every text if the model is empty. A single-language model scores 1.

    Results depend only on ``text``, so identical texts get identical results. Very long texts are processed in
    chunks. An empty input returns no rows, and existing columns with the three output names are overwritten.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        LanguageModel(model.dictionaries)
    )
    predictions = map_texts(
        docs,
        "text",
        "lang_pred string, score double",
        lambda text: model_bc.value.predict(text),
    )
    return predictions.withColumn(
        "rejected", (F.col("score") < min_margin) | (F.col("lang_pred") == UNDETERMINED)
    )


def _tokenize_in_chunks(text: str) -> Iterator[list[bytes]]:
    """Yield the lowercased words of each chunk of text, excluding ASCII digits and punctuation."""
    return (
        segment.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
        for segment in split_into_segments(text)
    )


def _join_words(words: Iterable[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "
