"""Pack tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.packing_plan import Pattern, plan_sequences
from footfall.llm.runtime import map_text_batches
from footfall.llm.token_ids import ID_BYTES, Encoder, id_bytes
from footfall.session import materialize_and_reset_stats

CAPACITY = 4096
MIN_SALTS = 256
PIECES_PER_SALT = 1_000_000

_SLOT_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result into chunks if it exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian unsigned 32-bit integers. A null
    or empty text produces one chunk containing only ``eos_id``. Rows with a duplicate or null ``doc_id`` are chunked
    like any other row. Other input columns are ignored.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))

    def encode_and_chunk(texts: Iterable[str | None]) -> Iterator[tuple[list[bytes]]]:
        eos_bytes = id_bytes([eos_id])
        bytes_per_chunk = capacity * ID_BYTES
        for encoded in encoder_bc.value.encode(text or "" for text in texts):
            ids = encoded + eos_bytes
            yield (
                [
                    ids[start : start + bytes_per_chunk]
                    for start in range(0, len(ids), bytes_per_chunk)
                ],
            )

    return (
        map_text_batches(
            docs.select("doc_id", "text"),
            "text",
            "pieces array<binary>",
            encode_and_chunk,
        )
        .selectExpr("doc_id", "posexplode(pieces) AS (piece, ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) DIV {ID_BYTES} AS length",
            "ids",
        )
    )


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` based on its ``length``, leaving no gaps between chunks.

    Only the length histogram is collected to the driver, and only the plan is broadcast: a few rows per possible
    length, regardless of the number of chunks. The n-th chunk of a length gets the plan's n-th slot for that length.

    Duplicate rows each get their own slot, and the result does not depend on input order. An empty input returns no
    rows. Existing ``sequence_id`` and ``offset`` columns are overwritten. Raises ``ValueError`` if a length is null
    or not between 1 and ``capacity``.
    """
    chunks = materialize_and_reset_stats(
        chunks.selectExpr("bigint(length) AS size", "struct(*) AS piece")
    )
    size_counts = chunks.groupBy(
        F.expr(f"IF(size BETWEEN 1 AND {capacity}, size, 0)")
    ).count()
    histogram = dict(size_counts.collect())
    if 0 in histogram:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )
    num_salts = max(
        MIN_SALTS, math.ceil(max(histogram.values(), default=0) / PIECES_PER_SALT)
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    packed_chunk = (
        F.col("piece")
        .withField(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
        .withField(
            "offset",
            F.col("first_offset")
            + relative_rank % F.col("per_sequence") * F.col("size"),
        )
    )
    return (
        _rank_within_size(chunks, num_salts)
        .join(F.broadcast(slots), "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(packed_chunk.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its chunks' concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _rank_within_size(chunks: DataFrame, num_salts: int) -> DataFrame:
    """Assign zero-based ranks to the chunks of each size, salting the window to avoid skew when one size dominates."""
    salted = chunks.withColumn("salt", F.pmod(F.xxhash64("piece"), F.lit(num_salts)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("size").orderBy("salt")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("size", "salt")
        .count()
        .select("size", "salt", preceding_count.alias("earlier"))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("size", "salt").orderBy(F.xxhash64("piece"))
        )
        - 1
    )
    ranked = salted.withColumn("within", local_rank).join(
        salt_offsets, ["size", "salt"]
    )
    return ranked.selectExpr("size", "piece", "earlier + within AS rank")


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Build a lookup table mapping rank ranges to sequences and offsets, for each length in each pattern."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_sequences in plan.items():
        offset = 0
        for size, count in pattern:
            slots.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + num_sequences * count,
                    sequence_id,
                    count,
                    offset,
                )
            )
            next_rank[size] += num_sequences * count
            offset += size * count
        sequence_id += num_sequences
    return pa.Table.from_struct_array(
        pa.array(slots, pa.struct(dict.fromkeys(_SLOT_COLUMNS, pa.int64())))
    )
