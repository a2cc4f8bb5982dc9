"""Generate weekly reports from the hourly metrics table.

``time_zone`` determines week boundaries and displayed times; an unknown one raises ``ValueError`` before anything is
written. Each week has one report, so writing it in another time zone replaces it.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.functions.hours import get_local_date
from footfall.jobs.config import read_zone_locations
from footfall.operators import narrative, reports
from footfall.session import cached
from footfall.sources.tables import (
    HOURLY_METRICS,
    REPORT_SECTIONS,
    SITE_SUMMARIES,
    WEEKLY_REPORTS,
    Table,
)
from footfall.sources.warehouse import Warehouse, upsert_by_key, get_partitions


def write_report(
    warehouse: Warehouse, today: date | None = None, time_zone: str | None = None
) -> None:
    """Write the last full week's report, one section per zone. Nothing is written if the week has no rows."""
    metrics = read_hourly_metrics_by_date(
        warehouse, *_resolve_report_week(warehouse, today, time_zone), time_zone
    )
    sections = reports.zone_sections(metrics, read_zone_locations(warehouse), time_zone)
    _write_report(warehouse, REPORT_SECTIONS, sections, clock.instant())


def write_summary(
    warehouse: Warehouse, today: date | None = None, time_zone: str | None = None
) -> None:
    """Write the last full week's executive summaries, one per site, as that week's report."""
    start, end = _resolve_report_week(warehouse, today, time_zone)
    two_week_metrics = read_hourly_metrics_by_date(
        warehouse, start - timedelta(weeks=1), end, time_zone
    )
    summaries = narrative.site_summaries(
        two_week_metrics, read_zone_locations(warehouse), start, time_zone
    )
    _write_report(warehouse, SITE_SUMMARIES, summaries, clock.instant())


def rebuild_reports(
    warehouse: Warehouse,
    now: datetime | str | None = None,
    time_zone: str | None = None,
) -> DataFrame:
    """Rebuild the report of every completed week that has rows, in one pass.

    Return all stored reports, with section and line counts for the rebuilt ones.
    """
    now = clock.instant(now)
    _, end_date = reports.report_week(get_local_date(warehouse.spark, now, time_zone))
    metrics = read_hourly_metrics_by_date(warehouse, None, end_date, time_zone)
    rebuilt_partitions = _write_report(
        warehouse,
        REPORT_SECTIONS,
        reports.zone_sections(metrics, read_zone_locations(warehouse), time_zone),
        now,
    )
    counts = (
        warehouse.read(REPORT_SECTIONS, rebuilt_partitions)
        .groupBy(*reports.WEEK_KEY)
        .agg(*to_columns("count(*) AS zone_sections", "sum(hour_lines) AS hour_lines"))
    )
    return (
        warehouse.read(WEEKLY_REPORTS)
        .drop("report_text", "parts_table")
        .join(counts, list(reports.WEEK_KEY), "left")
    )


def read_report(warehouse: Warehouse, start: date, end: date) -> Iterator[str]:
    """Yield the text of a stored report's parts in order, without loading them all into memory."""
    for report in (
        warehouse.read(WEEKLY_REPORTS)
        .filter(f"start_date = '{start}' AND end_date = '{end}'")
        .collect()
    ):
        if report.parts_table is None:
            yield report.report_text or ""
        else:
            table = (
                SITE_SUMMARIES
                if report.parts_table == SITE_SUMMARIES.name
                else REPORT_SECTIONS
            )
            parts = (
                warehouse.read(table, [f"start_date={start}"])
                .orderBy("position")
                .select("report_text")
            )
            yield from (part.report_text for part in parts.toLocalIterator())


def read_hourly_metrics_by_date(
    warehouse: Warehouse, start: date | None, end: date, time_zone: str | None = None
) -> DataFrame:
    """Read hourly metrics from the local date ``start``, if given, until ``end``, scanning only nearby partitions."""
    start_us = (
        clock.to_micros(clock.local_midnight(start)) - clock.DAY
        if start
        else clock.EARLIEST
    )
    metrics = warehouse.read_during(
        HOURLY_METRICS,
        [(start_us, clock.to_micros(clock.local_midnight(end)) + clock.DAY)],
    )
    return reports.filter_by_local_dates(metrics, start, end, time_zone)


def _write_report(
    warehouse: Warehouse, table: Table, parts: DataFrame, now: datetime
) -> set[str]:
    """Write the parts before the report entries, so a stored report never references missing parts."""
    with cached(parts):
        if partitions := get_partitions(table, parts):
            warehouse.overwrite(table, parts)
            existing = warehouse.read(WEEKLY_REPORTS, partitions)
            updates = reports.report_entries(parts, table.name, now)
            warehouse.overwrite(
                WEEKLY_REPORTS, upsert_by_key(WEEKLY_REPORTS, existing, updates)
            )
    return partitions


def _resolve_report_week(
    warehouse: Warehouse, today: date | None, time_zone: str | None
) -> tuple[date, date]:
    # Look up the local date even if a date is given, because the lookup also validates the time zone.
    current_date = get_local_date(warehouse.spark, clock.instant(), time_zone)
    return reports.report_week(today or current_date)
