"""Shared utilities for corpus operators: Python worker setup, row keys and a skew-safe join."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from footfall.session import prepare, new_scratch_path, materialize_and_reset_stats
from footfall.sources.files import Folder

# Spark's default batch size of 10,000 rows uses too much memory when each row is a full document.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "4m"

_ARCHIVE = "footfall-library.zip"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and limit the Arrow batch size unless it is already configured."""
    if prepare(spark).conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    package = Path(__file__).resolve().parents[1]
    if package.is_dir() and not any(
        name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
    ):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package.rglob("*.py"):
                archive.write(source, source.relative_to(package.parent))
        folder = Folder(spark, new_scratch_path(spark, "library"))
        folder.publish(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(folder.path(_ARCHIVE))


def map_texts(
    df: DataFrame,
    text_col: str,
    schema: str,
    func: Callable[..., tuple],
    *extra_cols: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying a Python function to ``text_col`` and any ``extra_cols``.

    ``func`` maps one row's values to a tuple of outputs. Null text is passed as ``None``, and invalid UTF-8 is
    replaced with U+FFFD. Values are transferred in Arrow batches, and all other columns stay in the JVM.
    """
    return map_text_batches(df, text_col, schema, partial(map, func), *extra_cols)


def map_text_batches(
    df: DataFrame,
    text_col: str,
    schema: str,
    func: Callable[..., Iterable[tuple]],
    *extra_cols: str,
) -> DataFrame:
    """Like :func:`map_texts`, but ``func`` takes a batch as one iterable per column and returns one tuple per row."""
    prepare_workers(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Arrow's default allocator retains freed memory for as long as Spark reuses the worker.
        pa.set_memory_pool(pa.system_memory_pool())
        for batch in batches:
            raw_texts, *extra_values = (field.to_pylist() for field in batch.flatten())
            texts = (
                None if value is None else value.decode(errors="replace")
                for value in raw_texts
            )
            yield pa.array(list(func(texts, *extra_values)), arrow_type)

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for each filter on its result.
    udf = F.arrow_udf(process_batches, result_schema).asNondeterministic()
    temp_col = temp_column_name(df)
    return _flatten_struct(
        df.withColumn(
            temp_col, udf(F.struct(F.col(text_col).cast("binary"), *extra_cols))
        ),
        temp_col,
        result_schema.names,
    )


def skew_safe_join(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` on ``join_key`` to the ``key`` column of ``lookup_df``, adding the other lookup columns.

    The join key may be arbitrarily skewed. Spark splits a skewed partition only if both sides come directly from
    a shuffle, so ``lookup_df`` is passed through ``explode`` to hide its existing partitioning.
    """
    prepare(df.sparkSession)
    temp_col = temp_column_name(df)
    lookup_structs = lookup_df.select(F.explode(F.array(F.struct("*"))).alias(temp_col))
    joined = df.join(lookup_structs, join_key == F.col(temp_col)["key"], how)
    if how in ("semi", "anti"):
        return joined
    return _flatten_struct(
        joined, temp_col, [column for column in lookup_df.columns if column != "key"]
    )


def bottom_k_by_hash(df: DataFrame, key_col: str, hash_col: str, k: int) -> DataFrame:
    """Return the ``k`` distinct rows with the smallest hashes for each key, tolerating arbitrary key skew.

    A plain window would receive ``k`` rows per key from every input partition. Instead, each key is split into many
    buckets, and the ``k``-th smallest bucket minimum is used as a threshold that prefilters to little over ``k`` rows.
    """
    bucket_minima = df.groupBy(key_col, F.pmod(hash_col, 8 * k)).agg(
        F.min(hash_col).alias("least")
    )
    threshold = F.get(F.sort_array(F.collect_list("least")), k - 1)
    # Materialize the thresholds so that Spark knows whether it can broadcast them before shuffling any rows.
    thresholds = materialize_and_reset_stats(
        bucket_minima.groupBy(F.col(key_col).alias("key")).agg(
            threshold.alias("ceiling")
        )
    )
    with_thresholds = skew_safe_join(df, F.col(key_col), thresholds)
    candidates = (
        with_thresholds.where(f"({hash_col} > ceiling) IS NOT TRUE")
        .select(*df.columns)
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(F.asc_nulls_last(hash_col))
    )
    return (
        candidates.withColumn("place", row_number)
        .where(F.col("place") <= k)
        .drop("place")
    )


def text_digest() -> Column:
    """Return a 128-bit digest of the ``text`` column for deduplication. Null is treated as an empty string."""
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.lit(""))))


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and text ``digest`` to distinguish documents with null or duplicate ids."""
    # Keep the digest nullable to match one read from a file; otherwise joining the two adds a cast and another shuffle.
    return F.expr(
        "struct(doc_id AS doc_id, IF(text IS NULL, NULL, xxhash64(text)) AS digest)"
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def _flatten_struct(df: DataFrame, struct_col: str, fields: list[str]) -> DataFrame:
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
