"""File-based inputs: JSON or YAML configuration and newline-delimited messages."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.ordered import with_row_numbers


def read_config_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at a path or glob as configuration documents, assigning IDs in file path order.

    ``.yaml`` and ``.yml`` files require PyYAML on the executors. YAML that fails to parse is passed through
    unchanged and rejected downstream like any other malformed document.
    """

    @F.pandas_udf("string")
    def yaml_to_json(texts: pd.Series) -> pd.Series:
        import yaml

        def convert(text: str) -> str:
            try:
                return json.dumps(yaml.safe_load(text), default=str, skipkeys=True)
            except (yaml.YAMLError, ValueError):
                return text

        return texts.map(convert)

    files_df = spark.read.text(str(path), wholetext=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS loaded_at",
        "value AS body",
    )
    is_yaml = "(endswith(path, '.yaml') OR endswith(path, '.yml'))"
    documents_df = files_df.where(f"NOT {is_yaml}").union(
        files_df.where(is_yaml).withColumn("body", yaml_to_json("body"))
    )
    return with_row_numbers(documents_df, ["path"], "doc_id").selectExpr(
        "doc_id", "loaded_at", "body"
    )


def assign_queue_offsets(messages_df: DataFrame, after_seq: int = 0) -> DataFrame:
    """Assign sequential queue offsets after ``after_seq`` to raw messages (``value``), ordered by their ``ts``."""
    timestamped_df = messages_df.selectExpr(
        "value", "get_json_object(value, '$.ts') AS sent"
    )
    return with_row_numbers(timestamped_df, ["sent", "value"], "place").selectExpr(
        f"{after_seq}L + place AS seq", "value"
    )
