"""Inputs for streaming jobs: file sources and replays of stored tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.session import prepare, new_scratch_path
from footfall.sources.files import Folder
from footfall.sources.messages import parse_detections
from footfall.sources.tables import EVENT_COLUMNS
from footfall.streaming.job import StreamJob


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``folder``, at most ``files_per_batch`` per trigger."""
    reader = (
        prepare(spark).readStream.schema(schema).option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def footage(frames: DataFrame, tracks: DataFrame) -> DataFrame:
    """Union frames and bounding boxes, batch or streaming. Frame rows have null box columns."""
    return tracks.unionByName(frames, allowMissingColumns=True)


def messages_and_documents(queue: DataFrame, documents: DataFrame) -> DataFrame:
    """Union queue messages and configuration documents, batch or streaming."""
    return queue.unionByName(documents, allowMissingColumns=True)


def queued_events(queue: DataFrame) -> DataFrame:
    """Parse valid queue messages into events, using the sequence number as ``id``."""
    return (
        parse_detections(queue)
        .filter("reason IS NULL")
        .selectExpr("seq AS id", *EVENT_COLUMNS)
    )


def replay(job: StreamJob, df: DataFrame, order_col: str, num_batches: int = 3) -> None:
    """Stream stored rows through a job in ``order_col`` order, restarting it for each batch, then finish the job."""
    for stream_df in simulate_batch_arrivals(df, order_col, num_batches):
        job.catch_up(stream_df)
    job.finish(stream_df)


def simulate_batch_arrivals(
    df: DataFrame, order_col: str, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Add stored rows to a source directory one batch at a time, yielding its stream after each batch.

    Rows are split into similarly sized ranges of ``order_col``. Spark writes each range in parallel to shared storage.
    """
    spark = df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "replay"))
    is_timestamp = dict(df.dtypes)[order_col] == "timestamp"
    order_expr = f"unix_micros({order_col})" if is_timestamp else order_col
    fractions = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches + 1))
    quantiles = df.selectExpr(
        f"percentile_approx({order_expr}, array({fractions}), {100 * num_batches})"
    ).first()[0]
    bounds = [
        f"timestamp_micros({q}L)" if is_timestamp else f"{q}L"
        for q in (quantiles or [0] * num_batches)[:-1]
    ]
    lower = ["true", *(f"{order_col} > {b}" for b in bounds)]
    upper = [*(f"{order_col} <= {b}" for b in bounds), "true"]
    for batch_id in range(num_batches):
        # Writing all batches at once would force each task to sort its entire partition.
        staging_dir = f"waiting/{batch_id}"
        df.filter(f"{lower[batch_id]} AND {upper[batch_id]}").write.parquet(
            folder.path(staging_dir)
        )
        if not spark.read.schema(df.schema).parquet(folder.path(staging_dir)).isEmpty():
            folder.move(staging_dir, f"inbox/{batch_id}")
        yield watch_folder(spark, folder.make("inbox"), df.schema)
