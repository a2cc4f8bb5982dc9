"""Corpus operators with their production settings, exposed as ``query(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import (
    decontamination,
    embedding_dedup,
    html_text,
    language,
    line_templates,
    packing,
    pseudonyms,
    quality,
    simhash,
    token_counts,
)
from footfall.llm.token_ids import resolve_tokenizer_path
from footfall.session import prepare, spread

# Hold out one third of the documents from all training so that model accuracy can be evaluated.
HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"

PSEUDONYM_SECRET = "spark.footfall.pseudonymSecret"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings``, ``pages`` or ``benchmark``."""
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    cleaned = line_templates.drop_recurring_lines(_read_texts(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id", "text", "size(dropped_lines) AS n_dropped_lines"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches at cosine similarity >= 0.93 and its near-duplicate group."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels that are not held out."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(f"NOT ({HELD_OUT})")
        .selectExpr("doc_id", "quality AS label")
    )
    model = quality.train(read_table(spark, data_dir, "documents"), labels)
    scored = quality.classify(_read_texts(spark, data_dir), model)
    return scored.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "score", "predicted")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using ``spark.footfall.pseudonymSecret`` as the key."""
    secret = spark.conf.get(PSEUDONYM_SECRET, None)
    if not secret:
        log.warning(
            "%s is not set; anyone can undo pseudonyms made with the trial key",
            PSEUDONYM_SECRET,
        )
    pseudonymized = pseudonyms.pseudonymize(
        _read_texts(spark, data_dir), (secret or "trial key").encode()
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "size(pii_spans) AS n_replaced", "pii_spans"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    pages = spread(read_table(spark, data_dir, "pages"))
    return html_text.extract_text(pages).select("page_id", "url", "title", "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score margin, flagging low-confidence predictions."""
    predictions = language.identify(
        _read_texts(spark, data_dir), train_language_model(spark, data_dir)
    )
    return predictions.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "lang_pred", "score", "rejected"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return decontamination.find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 4096-token training sequences."""
    return build_packing_manifest(_read_texts(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over 512 tokens."""
    counts = token_counts.count_tokens(
        _read_texts(spark, data_dir), resolve_tokenizer_path(COUNTING_VOCABULARY)
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        "n_whole",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component at a maximum Hamming distance of 3."""
    components = simhash.near_duplicates(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def train_language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """Train the language identification dictionaries on the documents that are not held out."""
    return language.train(
        read_table(spark, data_dir, "documents").filter(f"NOT ({HELD_OUT})")
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Chunk and pack ``docs``, replacing each chunk's token ids with a checksum."""
    chunks = packing.chunk_documents(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    return packing.pack(
        chunks.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
