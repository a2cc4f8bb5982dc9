"""Queries for weekly reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.reports import rebuild_reports, write_report, write_summary
from footfall.operators import reports
from footfall.operators.sites import zone_metadata
from footfall.plans import fragments as sql
from footfall.plans.defaults import NOW, REPORT_DAY
from footfall.sources.tables import (
    CAMERAS,
    HOURLY_METRICS,
    REPORT_SECTIONS,
    SITE_SUMMARIES,
    ZONES,
    read_exports,
)
from footfall.sources.warehouse import Warehouse


def weekly_report_rows(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DAY,
    time_zone: str | None = None,
) -> DataFrame:
    """Return last week's hourly metrics with zone and camera names and formatted report lines, in report order."""
    hourly_metrics, zones, cameras = read_exports(
        spark, data_dir, HOURLY_METRICS, ZONES, CAMERAS
    )
    week_metrics = reports.filter_by_local_dates(
        hourly_metrics, *reports.report_week(today), time_zone
    )
    return reports.report_rows(week_metrics, zone_metadata(zones, cameras), time_zone)


WEEKLY_REPORT_ROWS_SQL = f"""
SELECT zone_id, zone_name, camera_name, hour_utc, avg_occupancy, max_occupancy, avg_dwell_seconds, total_entries,
       CASE WHEN total_entries > 0 OR printf('%.1f', avg_occupancy)::DOUBLE > 0 THEN format(
           '{reports.HOUR_LINE_TEMPLATE}', dayname({sql.local("hour_utc")}), strftime({sql.local("hour_utc")}, '%H:%M'),
           printf('%.1f', avg_occupancy), max_occupancy, printf('%.1f', avg_dwell_seconds / 60), total_entries)
       END AS line
FROM ({sql.HOURLY_WITH_METADATA})
WHERE {sql.week_start("hour_utc")} = date_trunc('week', DATE '{REPORT_DAY}' - 6)"""


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DAY,
    time_zone: str | None = None,
) -> DataFrame:
    """Write last week's report and return its sections, one per zone."""
    warehouse = Warehouse.scratch(spark, data_dir)
    write_report(warehouse, today, time_zone)
    return warehouse.read(REPORT_SECTIONS).drop("hour_lines")


WEEKLY_REPORT_SQL = f"""
SELECT zone_id, start_date, start_date + 7 AS end_date,
       row_number() OVER (ORDER BY zone_name NULLS LAST, zone_id) AS position,
       concat_ws(chr(10),
                 format('{reports.SECTION_HEADER}', coalesce(zone_name, 'None'), coalesce(camera_name, 'None')),
                 lines) AS report_text
FROM (SELECT zone_id, zone_name, camera_name, {sql.week_start("hour_utc")} AS start_date,
             string_agg(line, chr(10) ORDER BY hour_utc) AS lines
      FROM ({WEEKLY_REPORT_ROWS_SQL}) GROUP BY ALL)"""


def weekly_report_narrative(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DAY,
    time_zone: str | None = None,
) -> DataFrame:
    """Write last week's executive summary and return each site's trend, peaks, dwell times and recommendations."""
    warehouse = Warehouse.scratch(spark, data_dir)
    write_summary(warehouse, today, time_zone)
    return warehouse.read(SITE_SUMMARIES)


def weekly_reports_catch_up(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    time_zone: str | None = None,
) -> DataFrame:
    """Rebuild the report for every due week that has data, then return all stored reports."""
    return rebuild_reports(Warehouse.scratch(spark, data_dir), now, time_zone)


WEEKLY_REPORTS_CATCH_UP_SQL = f"""
WITH rebuilt AS (
    SELECT start_date, start_date + 7 AS end_date, 'completed' AS status, {sql.at(NOW)} AS generated_at,
           count(DISTINCT zone_id) AS zone_sections,
           count(*) FILTER (total_entries > 0 OR avg_occupancy >= 0.05) AS hour_lines
    FROM (SELECT *, {sql.week_start("hour_utc")} AS start_date FROM ({sql.HOURLY_WITH_METADATA}))
    WHERE start_date + 6 <= {sql.local(sql.at(NOW))}::DATE GROUP BY start_date)
SELECT * FROM rebuilt
UNION ALL
SELECT start_date, end_date, status, generated_at, NULL, NULL
FROM weekly_reports ANTI JOIN rebuilt USING (start_date, end_date)"""
