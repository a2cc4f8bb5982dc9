"""Detect benchmark contamination in documents with a size-partitioned MinHash containment search.

A benchmark item has leaked into a document if the document contains at least a given fraction of the item's distinct
word shingles. Jaccard similarity is unsuitable because the document may be a thousand times longer, so sketches are
compared by containment. An item's sketch is its ``k`` smallest shingle hashes. Items are partitioned by size, and each
partition derives ``k`` from its largest item so that it exceeds the number of shingles a leak may be missing. Every
leak therefore overlaps the sketch, and there are no false negatives. A document's sketch is its hashes up to the
maximum sketch hash of the partitions it is long enough to match. Candidate pairs with enough sketch overlap are then
verified against the actual shingles.

Uses only built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.runtime import skew_safe_join, text_digest
from footfall.session import materialize_and_reset_stats

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# Matching an item with fewer words than this is not sufficient evidence of contamination.
MIN_EVIDENCE_WORDS = 8

# Sketch hashes kept beyond the number a leak may be missing, so a single common phrase does not yield a candidate.
MIN_SKETCH_HITS = 2

# Broadcast up to this many sketch hashes (about 60 bytes each). Larger indexes use a shuffle join.
MAX_BROADCAST_HASHES = 2_000_000

_BLOCK_SHINGLES = 256


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return ``doc_id, item_id, shared_shingles, item_shingles, containment`` for each item leaked into a document.

    Words are case-insensitive runs of letters and digits. An item shorter than a shingle is treated as one shingle
    and matches any document containing those words consecutively. Null texts and texts without words never match.
    IDs may be null, and duplicate rows produce a single pair. Extra columns are ignored, and empty input returns no
    rows. Very long texts are shingled in blocks.
    """
    leaks = _find_contaminated_texts(
        docs, items, shingle_words, min_containment, max_broadcast_hashes
    )
    leaks_with_item_ids = leaks.join(
        items.select(text_digest().alias("item"), "item_id").distinct(), "item"
    )
    doc_ids = docs.select("doc_id", text_digest().alias("document")).distinct()
    return skew_safe_join(
        doc_ids,
        F.col("document"),
        leaks_with_item_ids.withColumnRenamed("document", "key"),
        "inner",
    ).selectExpr(
        "doc_id",
        "item_id",
        "shared_shingles",
        "item_shingles",
        "shared_shingles / item_shingles AS containment",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks` finds a benchmark item."""
    leaks = _find_contaminated_texts(
        docs, items, shingle_words, min_containment, MAX_BROADCAST_HASHES
    )
    return skew_safe_join(
        docs,
        text_digest(),
        materialize_and_reset_stats(leaks.selectExpr("document AS key").distinct()),
        "anti",
    )


def drop_contaminated_with_originals(
    docs: DataFrame,
    originals: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop the rows of ``docs`` that are contaminated now, or were in ``originals`` before lines were removed.

    Removing lines can leave too little of an item to detect, or bring its fragments together, so both versions are
    searched. Unchanged originals are searched too, since skipping them would require shuffling all originals. IDs may
    be null or duplicated: a row that does not itself appear in ``originals`` is matched to the originals that share
    its ID and contain all its lines.
    """
    texts = docs.select("text").union(originals.select("text"))
    leaks = _find_contaminated_texts(
        texts, items, shingle_words, min_containment, MAX_BROADCAST_HASHES
    )
    leaks = materialize_and_reset_stats(leaks.selectExpr("document AS key").distinct())
    doc_fingerprints = materialize_and_reset_stats(_fingerprint_lines(docs))
    original_fingerprints = materialize_and_reset_stats(_fingerprint_lines(originals))
    contaminated_docs, contaminated_originals = (
        skew_safe_join(df, F.col("document"), leaks, "semi")
        for df in (doc_fingerprints, original_fingerprints)
    )
    modified_docs = skew_safe_join(
        doc_fingerprints, F.col("key"), original_fingerprints.select("key"), "anti"
    )
    keys_to_drop = contaminated_docs.select("key").union(
        _find_line_subsets(modified_docs, contaminated_originals)
    )
    return skew_safe_join(
        docs, _row_key(), materialize_and_reset_stats(keys_to_drop.distinct()), "anti"
    )


def split_by_min_words(
    items: DataFrame, min_words: int = MIN_EVIDENCE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``items`` into those with at least ``min_words`` words and shorter ones, which could match by chance."""
    is_long_enough = F.coalesce(F.array_size(_tokenize()), F.lit(0)) >= min_words
    return items.filter(is_long_enough), items.filter(~is_long_enough)


def _tokenize() -> Column:
    # Use upper case rather than lower case so that "ß" and "SS" also compare equal.
    return F.array_remove(F.split(F.upper("text"), r"[^\p{L}\p{M}\p{N}]+"), "")


def _row_key() -> Column:
    """Return a 128-bit digest of a row's ID and text."""
    return F.unhex(
        F.md5(F.concat_ws(" ", F.hex(text_digest()), F.col("doc_id").cast("string")))
    )


def _fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, its text digest as ``document``, and its non-blank ``lines`` hashed with the ID."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    hashes = F.array_distinct(
        F.transform(
            lines, lambda line: F.xxhash64(F.col("doc_id").cast("string"), line)
        )
    )
    return docs.select(
        _row_key().alias("key"), text_digest().alias("document"), hashes.alias("lines")
    )


def _find_line_subsets(fingerprints: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``key`` of each row in ``fingerprints`` whose lines all appear in a single row of ``sources``."""
    lines = fingerprints.selectExpr(
        "key AS remnant", "size(lines) AS n_lines", "explode(lines) AS line"
    )
    source_lines = sources.selectExpr(
        "key AS source", "explode(lines) AS key"
    ).distinct()
    return (
        skew_safe_join(lines, F.col("line"), source_lines, "inner")
        .groupBy("remnant", "source", "n_lines")
        .agg(F.countDistinct("line").alias("shared"))
        .filter("shared = n_lines")
        .selectExpr("remnant AS key")
    )


def _find_contaminated_texts(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int,
    min_containment: float,
    max_broadcast_hashes: int,
) -> DataFrame:
    """Return ``document, item, shared_shingles, item_shingles`` for each leak, identifying texts by digest."""
    items = materialize_and_reset_stats(
        _explode_shingles(items, "item", [shingle_words])
        .groupBy("item", F.least("n_words", F.lit(shingle_words)).alias("width"))
        .agg(F.collect_set(F.struct("hash", "shingle")).alias("shingles"))
        .withColumn("item_shingles", F.size("shingles").cast("long"))
        .withColumn(
            "required",
            F.expr(f"greatest(bigint(ceil(item_shingles * {min_containment:f})), 1)"),
        )
    )
    widths = sorted(
        row.width for row in items.select("width").distinct().collect()
    ) or [shingle_words]
    candidates = materialize_and_reset_stats(
        _find_candidate_pairs(
            docs, _build_item_sketches(items), widths, max_broadcast_hashes
        )
    )

    candidate_docs = skew_safe_join(
        docs.select("text"),
        text_digest(),
        candidates.selectExpr("document AS key"),
        "semi",
    ).distinct()
    candidate_item_shingles = (
        candidates.join(items, "item")
        .withColumn("shingle", F.explode("shingles.shingle"))
        .drop("shingles")
    )
    return (
        candidate_item_shingles.join(
            _explode_shingles(candidate_docs, "document", widths),
            ["document", "shingle"],
            "semi",
        )
        .groupBy("document", "item", "item_shingles", "required")
        .agg(F.count("*").alias("shared_shingles"))
        .filter("shared_shingles >= required")
        .drop("required")
    )


def _build_item_sketches(items: DataFrame) -> DataFrame:
    """Return one row per ``hash`` in each item's sketch, with the ``min_hits`` any leak is guaranteed to match."""
    items = items.withColumn("partition", F.ceil(2 * F.log2("item_shingles")))
    sketch_sizes = items.groupBy("partition").agg(
        F.expr(f"int(max(item_shingles - required)) + {MIN_SKETCH_HITS} AS k")
    )
    # Safe to broadcast: two partitions per doubling of item size gives at most 63 rows.
    return items.join(F.broadcast(sketch_sizes), "partition").selectExpr(
        "item",
        "partition",
        "required",
        "least(k, item_shingles) - (item_shingles - required) AS min_hits",
        "explode(slice(sort_array(shingles.hash), 1, k)) AS hash",
    )


def _find_candidate_pairs(
    docs: DataFrame,
    item_sketches: DataFrame,
    widths: list[int],
    max_broadcast_hashes: int,
) -> DataFrame:
    """Return the ``document, item`` pairs whose sketches overlap enough to be a possible leak."""
    partition_stats = (
        item_sketches.groupBy("partition")
        .agg(F.min("required"), F.max("hash"), F.count("*"))
        .collect()
    )
    hash_threshold = F.when(F.lit(False), 0)
    for _, min_required, max_hash, _ in sorted(
        partition_stats, key=lambda stats: -stats[2]
    ):
        hash_threshold = hash_threshold.when(F.col("n_words") >= min_required, max_hash)
    doc_sketches = _explode_shingles(docs, "document", widths).filter(
        F.col("hash") <= hash_threshold
    )
    index = item_sketches.select("hash", "item", "min_hits")
    if sum(n_hashes for *_, n_hashes in partition_stats) <= max_broadcast_hashes:
        index = F.broadcast(index)
    return (
        doc_sketches.join(index, "hash")
        .groupBy("document", "item", "min_hits")
        .agg(F.countDistinct("hash").alias("hits"))
        .filter("hits >= min_hits")
        .select("document", "item")
    )


def _explode_shingles(df: DataFrame, key_col: str, widths: list[int]) -> DataFrame:
    """Return one row per ``shingle`` with its ``hash``, the text's digest as ``key_col``, and the text's ``n_words``.

    Shingles of all ``widths`` are built from overlapping blocks of words, so exploded rows never carry a long text's
    full word array.
    """
    max_width = max(widths)
    starts_expr = (
        f"sequence(1, greatest(size(words) - {max_width - 1}, 1), {_BLOCK_SHINGLES})"
    )
    blocks_expr = f"transform({starts_expr}, start -> slice(words, start, {_BLOCK_SHINGLES + max_width - 1}))"
    word_exprs = ", ".join(
        f"IF({offset} < width, get(block, start + {offset}), NULL)"
        for offset in range(max_width)
    )
    return (
        # The inline generator stops Spark from re-tokenizing the text at every reference to the words column.
        df.select(
            F.inline(
                F.array(
                    F.struct(text_digest().alias(key_col), _tokenize().alias("words"))
                )
            )
        )
        .selectExpr(key_col, "size(words) AS n_words", "words")
        .selectExpr(
            key_col,
            "n_words",
            f"explode(IF(n_words > 0, {blocks_expr}, NULL)) AS block",
        )
        .withColumn("width", F.explode(F.lit(widths)))
        .selectExpr(
            "*", "explode(sequence(0, greatest(size(block) - width, 0))) AS start"
        )
        .selectExpr(
            key_col,
            "n_words",
            f"xxhash64({word_exprs}) AS hash",
            f"concat_ws(' ', {word_exprs}) AS shingle",
        )
    )
