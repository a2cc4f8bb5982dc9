"""Find the event table batches that each consumer has not processed yet.

Consumers track progress only in their checkpoints, so it is read from there. The check is read-only and works for both
running and stopped consumers. If a consumer advances during the check, its lag can only be overestimated.
"""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import DataFrame

from footfall.sources.tables import ZONE_EVENTS
from footfall.sources.warehouse import EXPORT_BATCH, Warehouse
from footfall.streaming.job import CONSUMER_MARKER, get_checkpoint_dir, get_job_dir


def get_pending_batches(
    warehouse: Warehouse, batches: Collection[str] | None = None
) -> dict[str, list[str]]:
    """Return the sorted, unprocessed ``batch=`` directories for each consumer that has ever been started.

    ``batches`` defaults to all batches that contain events. The export batch is always excluded, because consumers
    read the original export rather than its copy.
    """
    folder = warehouse.folder
    if batches is None:
        batches = [
            path.split("/")[1]
            for path in folder.matching(f"{ZONE_EVENTS.name}/batch=*/*/event_hour=*")
        ]
    batch_rows = [(batch,) for batch in set(batches) - {f"batch={EXPORT_BATCH}"}]
    consumers = [
        marker.split("/")[-2]
        for marker in folder.matching(f"{get_job_dir('*')}/{CONSUMER_MARKER}")
    ]
    if not batch_rows:
        return {consumer: [] for consumer in consumers}
    batches_df = warehouse.spark.createDataFrame(batch_rows, "batch string")
    return {
        consumer: sorted(
            row.batch
            for row in batches_df.join(
                _read_committed_batches(warehouse, consumer), "batch", "anti"
            ).collect()
        )
        for consumer in consumers
    }


def _read_committed_batches(warehouse: Warehouse, consumer: str) -> DataFrame:
    """Return the ``batch`` of every file a consumer has committed from its first source, the event table."""
    spark = warehouse.spark
    folder = warehouse.folder
    checkpoint_dir = get_checkpoint_dir(consumer)
    commit_ids = [
        int(path.rpartition("/")[2])
        for path in folder.matching(f"{checkpoint_dir}/commits/[0-9]*")
    ]
    # Source offsets follow the version and metadata lines. A dash means the source has produced no data yet.
    offset = (
        folder.read(f"{checkpoint_dir}/offsets/{max(commit_ids)}").splitlines()[2]
        if commit_ids
        else b"-"
    )
    if offset == b"-":
        return spark.sql("SELECT '' AS batch WHERE false")
    reader = spark.read.schema("path string, batchId bigint").option(
        "ignoreMissingFiles", "true"
    )
    source_log_df = reader.json(folder.path(f"{checkpoint_dir}/sources/0"))
    batch_expr = (
        f"regexp_extract(path, '.*/{ZONE_EVENTS.name}/(batch=[^/]+)/') AS batch"
    )
    return source_log_df.filter(
        source_log_df.batchId <= json.loads(offset)["logOffset"]
    ).selectExpr(batch_expr)
