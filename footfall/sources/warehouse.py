"""Table storage as plain partitioned directories, using Spark's native file listing, pruning and writers.

Each table uses one of three write modes, all of which can be retried after an interruption::

    hourly_metrics/hour_date=2025-03-07/                                   upsert via dynamic partition overwrite
    zone_events/batch=queue-000000000012/event_date=.../event_hour=.../    append, one directory per batch
    config/edition=000000000003/zones/                                     full replace; the latest edition is read
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import clock
from footfall.session import cached, run_concurrently, prepare, new_scratch_path
from footfall.sources.files import Folder
from footfall.sources.tables import Table

# The batch that holds a copy of a table's export. Once it exists, the original export is no longer read.
EXPORT_BATCH = "export-0"


class Warehouse:
    """Read and write the tables stored under ``root``.

    ``export`` is a directory of ``<table>.parquet`` exports that seed the warehouse, except for the tables in
    ``without``. Exports are read in place and never modified, and their location is persisted as a setting.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        export: str | None = None,
        without: Collection[Table] = (),
    ):
        self.spark = prepare(spark)
        self.folder = Folder(spark, root)
        self._settings: dict[str, Any] = {}
        if export:
            export_config = dict(
                folder=Folder(spark, export).require(),
                without=[table.name for table in without],
            )
            self.setting("export", lambda: export_config)

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        export: str | None = None,
        without: Collection[Table] = (),
    ) -> Warehouse:
        """Create a scratch warehouse in the cluster's shared directory, for trying jobs on exported tables."""
        return cls(spark, new_scratch_path(spark, "warehouse"), export, without)

    def setting(
        self, name: str, default_factory: Callable[[], Any] | None = None
    ) -> Any:
        """Return a write-once setting. If it is unset and ``default_factory`` is given, initialize and persist it."""
        if self._settings.get(name) is None:
            path = f"_settings/{name}"
            if default_factory and not self.folder.notes(path):
                with suppress(FileExistsError):
                    self.folder.note(path, dict(value=default_factory()))
            self._settings[name] = self.folder.notes(path).get("value")
        return self._settings[name]

    def location(self, table: Table) -> str | None:
        """Return the table's current data directory, or None if no job has written to it."""
        if table.editions:
            return self.folder.last(f"{table.editions}/edition=*/{table.name}")
        return None if self.folder.is_empty(table.name) else table.name

    def export_path(self, table: Table) -> str | None:
        """Return the path of the export that seeds the table, or None if there is none."""
        export = self.setting("export")
        filename = f"{table.name}.parquet"
        if (
            export
            and table.name not in export["without"]
            and Folder(self.spark, export["folder"]).exists(filename)
        ):
            return f"{export['folder']}/{filename}"
        return None

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table. If ``partitions`` is given, only those directories are listed and read."""
        written_df = self.read_written(table, partitions)
        if not self.export_path(table):
            return written_df
        return written_df.union(
            self.read_exported(table).filter(
                "true" if partitions is None else table.is_in(partitions)
            )
        )

    def read_during(self, table: Table, periods: Collection[clock.Period]) -> DataFrame:
        """Read the rows whose timestamp falls in any of the periods, using partition pruning."""
        time_filter = clock.in_periods(table.time, periods)
        written_df = self.read_written(
            table, where=f"{table.folders_during(periods)} AND {time_filter}"
        )
        return (
            written_df.union(self.read_exported(table).filter(time_filter))
            if self.export_path(table)
            else written_df
        )

    def read_written(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Read only the rows written by jobs, without reading the export."""
        directories = [table_dir] if (table_dir := self.location(table)) else []
        if directories and partitions is not None:
            directories = [
                f"{table_dir}/{name}"
                for name in partitions
                if self.folder.exists(f"{table_dir}/{name}")
            ]
        if not directories:
            return table.merge(table.empty(self.spark))
        paths = [self.folder.path(folder) for folder in directories]
        df = self.spark.read.load(
            paths,
            table.format,
            table.stored_schema,
            basePath=self.folder.path(table_dir),
        )
        return table.merge(df.filter(where).select(*table.columns))

    def read_exported(self, table: Table) -> DataFrame:
        """Read the exported rows that have not been superseded by warehouse writes."""
        path = self.export_path(table)
        table_dir = path and self.location(table)
        if (
            not path
            or table_dir
            and (
                table.editions
                or self.folder.exists(f"{table_dir}/batch={EXPORT_BATCH}")
            )
        ):
            return table.empty(self.spark)
        overwritten = (
            self._partitions_in(table, table_dir)
            if table_dir and table.partitions
            else []
        )
        df = table.read(self.spark, path)
        return df.filter(f"NOT {table.is_in(overwritten)}") if overwritten else df

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``. Spark commits them once all are written."""
        if not table.partitions:
            raise ValueError(
                f"{table.name} has no partitions, so Spark would delete it before writing"
            )
        table.writer(df).save(
            self.folder.path(table.name),
            mode="overwrite",
            partitionOverwriteMode="dynamic",
        )

    def upsert(self, table: Table, df: DataFrame) -> set[str]:
        """Upsert rows by the table's key, rewriting only the affected partitions. Return those partitions."""
        with cached(df.select(*table.columns)) as updates_df:
            if partitions := get_partitions(table, updates_df):
                self.overwrite(
                    table,
                    upsert_by_key(table, self.read(table, partitions), updates_df),
                )
        return partitions

    def append(
        self, table: Table, df: DataFrame, batch_name: str | None = None
    ) -> None:
        """Append rows to a table, in directories named after the batch."""
        with self.folder.staging() as staging_dir:
            self.write_to(staging_dir, {table: df})
            self.publish(table, staging_dir, batch_name or f"run-{uuid.uuid4().hex}")

    def append_new(self, table: Table, df: DataFrame) -> None:
        """Append only the rows whose key has not already been written to the table."""
        if not self.location(table):
            self.append(table, df)
            return
        with cached(df):
            self.append(table, self.new_rows(table, df))

    def new_rows(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows whose key no job has written to the table, scanning only the partitions in ``df``."""
        if not self.location(table):
            return df
        partitions = get_partitions(table, df) if table.partitions else None
        return null_safe_anti_join(df, self.read_written(table, partitions), table.key)

    def replace(
        self,
        table_dfs: Mapping[Table, DataFrame],
        keep: int | None = None,
        **metadata: Any,
    ) -> None:
        """Atomically replace tables that share an ``editions`` directory, without affecting concurrent readers.

        If ``keep`` is set, editions created by this instance are deleted once that many newer ones exist.
        """
        (editions,) = {table.editions for table in table_dfs}
        with self.folder.staging() as staging_dir:
            self.write_to(staging_dir, table_dfs, **metadata)
            version = parse_name_number(self.folder.last(f"{editions}/edition=*")) + 1
            self.folder.move(
                staging_dir,
                format_numbered_name(f"{editions}/edition=", version),
                disposable=bool(keep),
            )
        if keep:
            self.folder.discard(
                format_numbered_name(f"{editions}/edition=", version - keep)
            )

    def write_to(
        self, folder: str, table_dfs: Mapping[Table, DataFrame], **metadata: Any
    ) -> None:
        """Write the tables under a new directory as concurrent Spark jobs, with any metadata alongside them."""
        path = self.folder.path(folder)
        writes = [
            partial(table.writer(df).save, f"{path}/{table.name}")
            for table, df in table_dfs.items()
        ]
        run_concurrently(self.spark, writes)
        if metadata:
            self.folder.note(folder, metadata)

    def publish(self, table: Table, folder: str, batch_name: str) -> None:
        """Move the table's remaining staged data from ``folder`` into the table. This is idempotent."""
        staged_dir = f"{folder}/{table.name}"
        if table.partitions:
            for partition in self._partitions_in(table, staged_dir):
                self.folder.move(
                    f"{staged_dir}/{partition}",
                    f"{table.name}/{partition}/batch={batch_name}",
                )
        elif self.folder.last(f"{staged_dir}/[a-z]*"):
            self.folder.move(staged_dir, f"{table.name}/batch={batch_name}")

    def _partitions_in(self, table: Table, folder: str) -> list[str]:
        paths = self.folder.matching(
            "/".join([folder, *(f"{name}=*" for name in table.partitions)])
        )
        return [path.removeprefix(f"{folder}/") for path in paths]


def format_numbered_name(prefix: str, number: int) -> str:
    """Append a zero-padded number to ``prefix`` so that names sort in numeric order."""
    return f"{prefix}{number:012d}"


def parse_name_number(name: str | None) -> int:
    """Parse the number from a name built by :func:`format_numbered_name`, or return -1 if there is no name."""
    return int(name[-12:]) if name else -1


def get_partitions(table: Table, df: DataFrame) -> set[str]:
    """Return the partition paths of ``table`` present in ``df``: at most one per calendar hour."""
    partitions_df = df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in table.partitions.items())
    ).distinct()
    paths_df = partitions_df.selectExpr(
        *(f"concat('{name}=', string({name}))" for name in table.partitions)
    )
    return {"/".join(row) for row in paths_df.collect()}


def get_covering_periods(
    df: DataFrame, first_us: str, last_us: str
) -> list[clock.Period]:
    """Return periods covering every row's inclusive range from ``first_us`` to ``last_us``: at most one per hour."""
    by_hour = df.groupBy(F.expr(clock.floor_div(first_us, clock.HOUR)))
    bounds_df = by_hour.agg(
        F.expr(f"min({first_us})"), F.expr(f"max({last_us})")
    ).collect()
    return [(start, last + 1) for _, start, last in bounds_df]


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no matching key in ``right_df``, treating nulls as equal."""
    keys_df = right_df.selectExpr(*(f"{name} AS other_{name}" for name in join_keys))
    return left_df.join(
        keys_df,
        F.expr(" AND ".join(f"{name} <=> other_{name}" for name in join_keys)),
        "left_anti",
    )


def upsert_by_key(
    table: Table, existing_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Return all rows of ``updates_df`` plus the existing rows whose key is not among them."""
    return null_safe_anti_join(existing_df, updates_df, table.key).union(
        updates_df.select(*table.columns)
    )
