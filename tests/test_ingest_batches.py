"""Tests that a large backlog is split into event table batches without a Spark job per batch."""

from __future__ import annotations

from footfall.sources.tables import DETECTION_QUARANTINE, DETECTIONS_RAW, Table
from footfall.streaming.events import DetectionIngest
from tests.compare import rows
from tests.made_up import make_detection, make_dataframe, queue


def test_multi_batch_backlog_uses_one_write_per_delivery_and_skips_duplicates(
    spark, stocked, monkeypatch
):
    written_tables, original_writer = [], Table.writer

    def record_write(table, *args):
        written_tables.append(table.name)
        return original_writer(table, *args)

    monkeypatch.setattr(Table, "writer", record_write)
    # Messages 5 and 6 are deliberately malformed and fill an entire batch.
    warehouse = stocked()
    messages = queue(
        *("broken" if seq in (5, 6) else make_detection() for seq in range(1, 14))
    )
    for batch_id, micro_batch in enumerate((messages[:7], messages)):
        DetectionIngest(warehouse, batch_size=2).process(
            make_dataframe(spark, DETECTIONS_RAW, micro_batch), batch_id
        )
    assert len(written_tables) == 2

    batches_df = (
        spark.read.parquet(warehouse.folder.path("zone_events"))
        .groupBy("batch")
        .agg({"seq": "collect_list"})
    )
    assert [sorted(seqs) for _, seqs in rows(batches_df)] == [
        [1, 2],
        [3, 4],
        [7],
        [8],
        [9, 10],
        [11, 12],
        [13],
    ]
    assert rows(warehouse.read(DETECTION_QUARANTINE), "seq") == [(5,), (6,)]
    batch_metadata = [
        warehouse.folder.notes(batch_dir)
        for batch_dir in warehouse.folder.matching("zone_events/batch=*")
    ]
    assert [metadata["highest_seq"] for metadata in batch_metadata] == [
        2,
        4,
        6,
        7,
        8,
        10,
        12,
        13,
    ]
    assert [metadata["accepted"] for metadata in batch_metadata] == [
        2,
        2,
        0,
        1,
        1,
        2,
        2,
        1,
    ]
