"""A fastText-style quality classifier based on learned subword embeddings.

Each text is represented by the mean embedding of its hashed words and character n-grams, which a softmax layer maps
to class probabilities (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.runtime import map_texts
from footfall.llm.sampling import collect_sampled_texts, build_text_index
from footfall.llm.segments import split_into_segments

BUCKET_BITS = 18
LONGEST_NGRAM = 4
DIMENSIONS = 8

MAX_TRAINING_DOCS = 4000
MAX_BYTES_PER_CLASS = 32 * 1024 * 1024
EPOCHS = 3
MIN_STEPS = 3000

# Each embedding gets a small fraction of a text's gradient, so its learning rate is far above the output layer's.
VECTOR_RATE, OUTPUT_RATE = 50.0, 0.02

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_REPEATED_WORD_HASH = crc32(b"<repeated word>")


def features(text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word and character n-gram hash buckets for each segment of the full text."""
    for segment in split_into_segments(text or ""):
        word_hashes = np.fromiter(map(crc32, segment.encode().split()), np.uint32)
        # Mean pooling cannot detect consecutive repeats of a word, so they get a dedicated embedding.
        word_hashes[1:][word_hashes[1:] == word_hashes[:-1]] = _REPEATED_WORD_HASH
        code_points = np.frombuffer(f" {segment} ".encode("utf-32-le"), "<u4")
        ngram_hashes = [code_points * _HASH_MULTIPLIER]
        for size in range(2, LONGEST_NGRAM + 1):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] ^ code_points[size - 1 :]) * _HASH_MULTIPLIER
            )
        yield word_hashes >> (32 - BUCKET_BITS), np.concatenate(ngram_hashes[1:]) >> (
            32 - BUCKET_BITS
        )


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one embedding per hash bucket and a softmax output layer."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, int]], epochs: int = EPOCHS, seed: int = 0
    ) -> QualityModel:
        """Minimize cross-entropy with SGD, one text per step, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        vectors = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
        bias = np.zeros(2, np.float32)
        output = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, 2)).astype(np.float32)
        n_epochs = max(epochs, math.ceil(MIN_STEPS / max(len(examples), 1)))
        order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(n_epochs)]
        )
        for step, example_index in enumerate(order):
            text, label = examples[example_index]
            buckets, weights = _extract_hashed_features(text)
            embeddings = vectors.take(buckets, axis=0)
            lr_scale = 1 - step / len(order)
            mean = weights @ embeddings
            error = _softmax(mean @ output + bias)
            error[label] -= 1
            vectors[buckets] = embeddings - np.outer(
                weights, VECTOR_RATE * lr_scale * (output @ error)
            )
            output -= OUTPUT_RATE * lr_scale * np.outer(mean, error)
            bias -= OUTPUT_RATE * lr_scale * error
        return cls(vectors, output, bias)

    def score(self, text: str | None) -> float:
        """Return the probability of class 1. Words and n-grams each contribute half of the mean embedding."""
        totals, counts = np.zeros(2), np.zeros(2)
        for feature_groups in features(text):
            totals += [
                self._leaning.take(buckets).sum(dtype=np.float64)
                for buckets in feature_groups
            ]
            counts += [len(buckets) for buckets in feature_groups]
        return float(
            _softmax(self.bias + [0, (totals / np.maximum(counts, 1)).mean()])[1]
        )

    @cached_property
    def _leaning(self) -> np.ndarray:
        """Per-bucket logit difference (class 1 minus class 0). The linear layer can be applied before pooling."""
        return self.vectors @ (self.output[:, 1] - self.output[:, 0])


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_bytes: int = MAX_BYTES_PER_CLASS,
) -> QualityModel:
    """Train a model on the texts in ``docs`` that have a matching ``doc_id, label`` row in ``labels``.

    The sample is limited to ``max_docs`` distinct, untruncated texts and ``max_bytes`` per class. Null texts, null
    ids and labels other than 0 and 1 are excluded. With no training examples, every score is 0.5.
    """
    valid_labels = (
        labels.selectExpr("doc_id", "int(label) AS label")
        .filter("label IN (0, 1)")
        .distinct()
    )
    labelled = (
        build_text_index(docs, "doc_id")
        .join(valid_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    return QualityModel.fit(
        collect_sampled_texts(
            docs, labelled.orderBy("digest", "label").limit(max_docs), max_bytes
        )
    )


def classify(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 for each full text, and ``predicted``, which is 1 when ``score >= 0.5``.

    Scores depend only on ``text``, so identical texts get identical scores. Null and empty texts are scored using
    only the biases. Very long texts are processed in segments, and empty input returns no rows. Existing ``score``
    and ``predicted`` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score(text: str | None) -> tuple[float]:
        return (broadcast_model.value.score(text),)

    return map_texts(docs, "text", "score double", score).withColumn(
        "predicted", F.expr("int(score >= 0.5)")
    )


def _extract_hashed_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct hash buckets and their weights in its mean embedding."""
    feature_groups = [
        np.concatenate(parts) for parts in zip(*features(text), strict=True)
    ] or [np.zeros(0, np.uint32)]
    buckets, inverse_indices = np.unique(
        np.concatenate(feature_groups), return_inverse=True
    )
    weights = np.concatenate(
        [np.full(len(group), 0.5 / max(len(group), 1)) for group in feature_groups]
    )
    return buckets, np.bincount(inverse_indices, weights).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
