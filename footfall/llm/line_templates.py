"""Remove boilerplate lines by mining recurring templates with a fixed-depth parse tree.

This is an order-independent variant of the tree used by the Drain log parser (He et al., 2017).

1. Each line is normalized to a *shape*, with tokens containing a digit, email address or URL masked as ``<*>``.
2. Its token count and leading tokens determine its *leaf*. Lines are only compared within the same leaf.
3. Within a leaf, the tokens that a shape shares with others at the same position are constant. If enough of them
   are, the rest are variable fields, and the shape becomes a *template*, such as ``Posted by <*> in <*> about it``.
4. A line is dropped if its shape or template occurs in enough documents.
5. A line too short for step 3 may still have one variable field, as in ``Posted by <*>``, under stricter thresholds.

Text shared by versions of the same document is content, not boilerplate. *Near-duplicates*, texts whose content is
almost entirely found in other texts, therefore count as a single document.

Everything runs as built-in Spark expressions. Lines are shuffled as 64-bit hashes, and full texts are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.runtime import skew_safe_join
from footfall.session import enable_exchange_reuse, materialize_and_reset_stats

WILDCARD = "<*>"
MIN_DOCS = 3
LEADING_TOKENS = 2
MIN_SIMILARITY = 0.7

# Ordinary sentences of the same length often share a few words by chance.
MIN_CONSTANT_TOKENS = 5

# A template with fewer constant tokens must therefore occur in at least this many documents.
MIN_SHORT_DOCS = 10

# A text is a near-duplicate if at least this fraction of it is in lines that share a prefix or suffix of END_TOKENS
# tokens with a line in another text. Edits rarely change both ends of a line.
MIN_COPIED_RATIO = 0.8
END_TOKENS = 8

# In a large near-duplicate cluster, a few versions differ too much to be detected. To keep them from emptying the
# rest, a line is only dropped from near-duplicates if it occurs in at least one unrelated document per this many copies.
COPIES_PER_DOCUMENT = 20

# A document's result depends only on its text. The salt, a hash of its id, spreads duplicates across partitions.
_DOCUMENT_KEY = ["salt", "digest"]

_VARIABLE_TOKEN = r"(?<!\S)(?=\S*?(?:[\d@]|://))\S++"

# A line without any of these characters has no variable tokens and no whitespace other than spaces.
_NEEDS_NORMALIZATION = r"[0123456789@/\t\x0B\f\r]"


def drop_recurring_lines(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    leading_tokens: int = LEADING_TOKENS,
    min_similarity: float = MIN_SIMILARITY,
    min_short_docs: int = MIN_SHORT_DOCS,
) -> DataFrame:
    """Remove from ``text`` every line whose template occurs in ``min_docs`` or more documents; add ``dropped_lines``.

    ``dropped_lines`` holds the original zero-based numbers of the removed lines. The rest of the text is unchanged,
    including blank lines. Exact duplicates and near-duplicates count as one document, so they are left intact for
    document deduplication rather than all being emptied. A line repeated within a document counts once. A line with
    no letters outside its variable tokens must recur verbatim.

    Null text stays null, and text containing only boilerplate becomes empty. Each input row produces exactly one
    output row, regardless of text length or a null or duplicate ``doc_id``. An empty input returns no rows. An
    existing ``dropped_lines`` column is overwritten.

    In a line of at most five tokens, one token after the leading tokens may vary, regardless of ``min_similarity``.
    Its template must occur in at least ``min_short_docs`` documents, with at least ``min_docs`` distinct values.
    """
    keyed_docs = docs.select(
        F.hash("doc_id").alias("salt"),
        F.xxhash64("text").alias("digest"),
        F.struct("*").alias("row"),
    )
    lines = materialize_and_reset_stats(_parse_lines(keyed_docs, leading_tokens))
    candidates = _filter_frequent_leaves(
        lines.drop("opening", "ending", "length"), min_docs
    )
    candidates = materialize_and_reset_stats(
        skew_safe_join(
            candidates,
            F.col("digest"),
            materialize_and_reset_stats(_find_near_duplicates(lines)),
        ).fillna(False, "is_copy")
    )
    short_matches = materialize_and_reset_stats(
        _match_short_templates(
            candidates, lines, leading_tokens, min_docs, max(min_docs, min_short_docs)
        )
    )

    # Both joins below reuse this shuffle. The generator prevents column pruning from changing it for one of them.
    # The key must stay outside the generator, or Spark would lose track of the output partitioning.
    keyed_docs = keyed_docs.repartition(*_DOCUMENT_KEY).selectExpr(
        *_DOCUMENT_KEY, "inline(array(struct(row)))"
    )
    templates = _extract_templates(
        _get_shape_tokens(keyed_docs, candidates), min_similarity
    )
    occurrences = enable_exchange_reuse(
        skew_safe_join(candidates, F.col("shape"), templates).selectExpr(
            *_DOCUMENT_KEY,
            "is_copy",
            "line_no",
            "explode(array_compact(array(shape, template))) AS key",
        )
    )
    dropped_lines = (
        _filter_recurring(occurrences.union(short_matches), min_docs)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.array_sort(F.collect_set("line_no")).alias("dropped"))
    )
    cleaned_row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
                _join_retained_lines()
            ),
        )
        .withField("dropped_lines", F.coalesce("dropped", F.array()))
    )
    return (
        keyed_docs.join(dropped_lines, _DOCUMENT_KEY, "left")
        .withColumn("lines", F.split("row.text", "\n"))
        .select(F.inline(F.array(cleaned_row)))
    )


def _normalize_line(line: Column) -> Column:
    """Mask variable tokens and collapse whitespace to single spaces."""
    masked = F.regexp_replace(line, _VARIABLE_TOKEN, WILDCARD)
    normalized = F.regexp_replace(
        F.when(masked.rlike(r"\p{L}"), masked).otherwise(line), r"\s+", " "
    )
    return F.trim(
        F.when(
            line.rlike(_NEEDS_NORMALIZATION) | line.contains("  "), normalized
        ).otherwise(line)
    )


def _parse_lines(keyed_docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Explode documents into one row per non-blank line.

    Each row has the document key, ``line_no``, ``leaf``, ``shape``, ``length``, prefix and suffix hashes and, for
    short lines, ``fields``.
    """
    token_count = "octet_length(shape) - octet_length(replace(shape, ' ', '')) + 1"
    field_expr = rf"struct(xxhash64({token_count}, place, token) AS field, token RLIKE r'\p{{L}}' AS has_letter)"
    fields_expr = f"transform(split(shape, ' '), (token, place) -> {field_expr})"
    return (
        keyed_docs.select(
            *_DOCUMENT_KEY,
            F.posexplode(F.split("row.text", "\n")).alias("line_no", "line"),
        )
        .select(
            *_DOCUMENT_KEY,
            "line_no",
            F.explode(F.array(_normalize_line(F.col("line")))).alias("shape"),
        )
        .filter("shape != ''")
        .selectExpr(
            *_DOCUMENT_KEY,
            "line_no",
            f"xxhash64({token_count}, substring_index(shape, ' ', {leading_tokens})) AS leaf",
            f"IF({token_count} <= {MIN_CONSTANT_TOKENS}, {fields_expr}, NULL) AS fields",
            f"xxhash64(substring_index(shape, ' ', {END_TOKENS})) AS opening",
            f"xxhash64(substring_index(shape, ' ', {-END_TOKENS})) AS ending",
            "octet_length(shape) AS length",
            "xxhash64(shape) AS shape",
        )
    )


def _find_near_duplicates(lines: DataFrame) -> DataFrame:
    """Return the digest of each near-duplicate text as ``key``, with an ``is_copy`` flag."""
    affixes = lines.selectExpr(
        "explode(array(opening, ending)) AS key", "hash(digest) AS text"
    )
    shared_affixes = materialize_and_reset_stats(
        affixes.groupBy("key")
        .agg(F.expr("min(text) != max(text) AS is_shared"))
        .filter("is_shared")
    )
    flagged = lines.select("digest", "length", "opening", "ending")
    for affix_col in ("opening", "ending"):
        flagged = skew_safe_join(
            flagged,
            F.col(affix_col),
            shared_affixes.withColumnRenamed("is_shared", affix_col),
        )
    copied_ratio = "sum(IF(opening OR ending, length, 0)) / sum(length)"
    texts = flagged.groupBy(F.col("digest").alias("key")).agg(
        F.expr(f"{copied_ratio} >= {MIN_COPIED_RATIO} AS is_copy")
    )
    return texts.filter("is_copy")


def _filter_recurring(occurrences: DataFrame, min_docs: int) -> DataFrame:
    """Keep occurrences whose shape or template, identified by ``key``, appears in enough unrelated documents."""
    recurring_keys = (
        occurrences.select("key", "digest", "is_copy")
        .distinct()
        .groupBy("key")
        .agg(
            F.count_if(~F.col("is_copy")).alias("unrelated"),
            F.count_if("is_copy").alias("copies"),
        )
        .filter(f"unrelated + least(copies, 1) >= {min_docs}")
        .selectExpr(
            "key", f"unrelated * {COPIES_PER_DOCUMENT} >= copies AS goes_from_copies"
        )
    )
    return skew_safe_join(occurrences, F.col("key"), recurring_keys, "inner").filter(
        "goes_from_copies OR NOT is_copy"
    )


def _filter_frequent_leaves(lines: DataFrame, min_docs: int) -> DataFrame:
    """Keep lines whose leaf has at least ``min_docs`` lines. Most prose lines have a unique leaf and cannot recur."""
    frequent_leaves = (
        lines.groupBy(F.col("leaf").alias("key")).count().filter(f"count >= {min_docs}")
    )
    return skew_safe_join(lines, F.col("leaf"), frequent_leaves.select("key"), "semi")


def _match_short_templates(
    candidates: DataFrame,
    lines: DataFrame,
    leading_tokens: int,
    min_shapes: int,
    min_docs: int,
) -> DataFrame:
    """Return occurrences of templates shared by enough short candidate lines that differ in only one position.

    Chance co-occurrences of common words increase with corpus size. A template must therefore also account for at
    least half of the same-length shapes that have its rarest constant token at the same position.
    """
    constants_expr = f"transform(slice(fields, {leading_tokens + 1}, size(fields)), open -> array_remove(fields, open))"
    occurrences = (
        candidates.filter("fields IS NOT NULL")
        .selectExpr(
            *_DOCUMENT_KEY,
            "is_copy",
            "line_no",
            "shape",
            f"explode({constants_expr}) AS constants",
        )
        .filter("array_contains(constants.has_letter, true)")
        .withColumn("template", F.xxhash64("constants.field"))
    )
    template_fields = (
        occurrences.groupBy("template", "constants")
        .agg(
            F.countDistinct("digest").alias("docs"),
            F.countDistinct("shape").alias("shapes"),
        )
        .filter(f"docs >= {min_docs} AND shapes >= {min_shapes}")
        .selectExpr("template", "shapes", "explode(constants.field) AS field")
    )
    fields = lines.selectExpr("shape", "explode(fields.field) AS key")
    support = fields.groupBy("key").agg(F.countDistinct("shape").alias("support"))
    templates = (
        skew_safe_join(template_fields, F.col("field"), support, "inner")
        .groupBy(F.col("template").alias("key"), "shapes")
        .agg(F.min("support").alias("rarest"))
        .filter("2 * shapes >= rarest")
    )
    matches = skew_safe_join(
        occurrences, F.col("template"), templates.select("key"), "semi"
    )
    return matches.selectExpr(*_DOCUMENT_KEY, "is_copy", "line_no", "template AS key")


def _get_shape_tokens(keyed_docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``leaf, shape, tokens`` for each distinct shape, reading the tokens from a representative line."""
    representative_lines = (
        lines.groupBy("leaf", "shape")
        .agg(F.expr("min(struct(salt, digest, line_no)) AS example"))
        .groupBy("example.salt", "example.digest")
        .agg(F.expr("collect_list(struct(example.line_no, leaf, shape)) AS wanted"))
    )
    return (
        keyed_docs.join(representative_lines, _DOCUMENT_KEY)
        .selectExpr("wanted", r"explode(array(split(row.text, '\n'))) AS lines")
        .selectExpr(
            "inline(transform(wanted, w -> (w.leaf, w.shape, lines[w.line_no]))) AS (leaf, shape, line)"
        )
        .distinct()
        .select(
            "leaf",
            "shape",
            F.split(_normalize_line(F.col("line")), " ").alias("tokens"),
        )
    )


def _extract_templates(shapes: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``template`` of each shape (as ``key``) that shares enough tokens with other shapes in its leaf.

    A token's support is the number of shapes in the leaf that have it at that position. The threshold is the support
    reached by the required fraction of a shape's tokens. Tokens with at most half that support are variable fields.
    """
    required_expr = f"int(greatest(ceil(size(tokens) * {min_similarity}), {MIN_CONSTANT_TOKENS})) AS required"
    fields = (
        enable_exchange_reuse(shapes.selectExpr("*", required_expr))
        .selectExpr(
            "leaf", "shape", "required", "posexplode(tokens) AS (position, token)"
        )
        .selectExpr("shape", "required", "xxhash64(leaf, position, token) AS field")
    )
    shared_fields = (
        fields.groupBy(F.col("field").alias("key"))
        .agg(F.count("*").alias("support"))
        .filter("support > 1")
    )
    return (
        skew_safe_join(fields, F.col("field"), shared_fields, "inner")
        .groupBy("shape", "required")
        .agg(
            F.expr("sort_array(collect_list(struct(support, field)), false) AS ranked")
        )
        .filter("size(ranked) >= required")
        .selectExpr(
            "shape AS key",
            "xxhash64(sort_array(filter(ranked, t -> 2 * t.support > ranked[required - 1].support).field)) AS template",
        )
    )


def _join_retained_lines() -> Column:
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
