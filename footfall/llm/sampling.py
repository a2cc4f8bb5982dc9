"""Deterministic, size-limited sampling of labelled texts for training small models."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_text_index(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, ``digest`` and ``n_bytes`` for each non-null text, so sampling need not shuffle the texts."""
    metadata_cols = F.xxhash64("text").alias("digest"), F.octet_length("text").alias(
        "n_bytes"
    )
    return docs.filter("text IS NOT NULL").select(*columns, *metadata_cols)


def collect_sampled_texts(
    docs: DataFrame, sample_df: DataFrame, max_bytes: int
) -> list[tuple[str, object]]:
    """Collect the full text and label for a bounded sample of ``digest, n_bytes, label`` rows, in digest order.

    A text is skipped if it would push the total size for its label over ``max_bytes``.
    """
    selected, bytes_by_label = [], Counter()
    for digest, n_bytes, label in sorted(
        sample_df.select("digest", "n_bytes", "label").collect()
    ):
        if bytes_by_label[label] + n_bytes <= max_bytes:
            bytes_by_label[label] += n_bytes
            selected.append((digest, label))
    if not selected:
        return []
    selected_digests = docs.sparkSession.createDataFrame(
        pa.table({"digest": [digest for digest, _ in selected]})
    )
    matched_docs = (
        docs.select(F.xxhash64("text").alias("digest"), F.col("text").cast("binary"))
        .join(F.broadcast(selected_digests), "digest", "semi")
        .distinct()
    )
    text_by_digest = dict(matched_docs.collect())
    return [
        (text_by_digest[digest].decode(errors="replace"), label)
        for digest, label in selected
    ]
