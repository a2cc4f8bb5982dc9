"""Alerting with changing configuration: each check uses the rules in effect as of its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.jobs.config import init_config_version
from footfall.operators import alerts, config
from footfall.sources.tables import (
    CAMERAS,
    CONFIG_DOCS,
    THRESHOLD_LIST,
    ZONE_THRESHOLDS,
    ZONES,
    Table,
)
from footfall.streaming.alerts import ThresholdAlerts
from footfall.streaming.events import DetectionIngest
from footfall.streaming.job import Batch

CAMERA_ENTRIES = Table(
    "camera_entries",
    dict(id="bigint", doc_id="bigint", created_at="timestamp", name="string"),
    key=("id", "doc_id"),
)
ZONE_ENTRIES = CAMERA_ENTRIES.named(
    "zone_entries",
    columns=dict(
        **CAMERA_ENTRIES.columns, camera_id="bigint", thresholds=THRESHOLD_LIST
    ),
)


class ConfiguredIngest(DetectionIngest):
    """Ingest queue messages and record the zone and camera entries from incoming configuration documents.

    Both arrive in one stream, where each row is either a message or a document. The stored configuration is left
    unchanged because it is the baseline in effect before the first document.
    """

    name = "configured_ingest"

    def step(self, batch: Batch, df: DataFrame) -> None:
        # Write documents first so this batch's messages cannot finalize a check before its rules are available.
        documents_df = df.filter("doc_id IS NOT NULL").select(*CONFIG_DOCS.columns)
        if not documents_df.isEmpty():
            parsed_df = batch.cache(config.parse_documents(documents_df))
            self.warehouse.append_new(
                CAMERA_ENTRIES, config.extract_cameras(parsed_df, by_document=True)
            )
            self.warehouse.append_new(
                ZONE_ENTRIES, config.extract_zones(parsed_df, by_document=True)
            )
            self.warehouse.replace(init_config_version(self.warehouse, parsed_df))
        super().step(batch, df.filter("doc_id IS NULL"))


class ChangingRuleAlerts(ThresholdAlerts):
    """Run threshold checks using the stored configuration and the documents loaded as of each check's timestamp.

    Changing, deleting or restoring a rule never resets its alert.
    """

    name = "changing_rule_alerts"

    def rules(self) -> DataFrame:
        tables = (ZONE_THRESHOLDS, ZONES, CAMERAS, ZONE_ENTRIES, CAMERA_ENTRIES)
        return alerts.rule_history(*map(self.warehouse.read, tables))
