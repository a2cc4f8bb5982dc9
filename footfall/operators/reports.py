"""Weekly report generation: the reporting period, per-zone text sections and report table rows.

When ``tz`` is given, weeks and times use that time zone. An hour belongs to the date on which it starts, so a
week with a DST transition has 167 or 169 hours. In some time zones the hourly buckets start on the half hour.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import clock, to_columns
from footfall.functions.hours import day_start
from footfall.functions.text import (
    format_template,
    concat_ordered,
    one_decimal,
    choice_at,
    quoted,
    shown,
)
from footfall.operators.ordered import with_row_numbers

# Section text: header template, hourly line template and weekday names.
SECTION_HEADER = "**Zona: {} ({})**"
HOUR_LINE_TEMPLATE = "- {}, {}: Ocupación Promedio: {}, Ocupación Máxima: {}, Estancia Promedio: {} min, Total Entradas: {}"
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# An hour is active if it has any entries or its mean occupancy rounds to at least 0.1.
IS_ACTIVE = "(total_entries > 0 OR avg_occupancy >= 0.05D)"

REPORT_REFERENCE = "Informe en {} secciones: véase la tabla {}, start_date = {}."
WEEK_KEY = ("start_date", "end_date")


def report_week(today: date) -> tuple[date, date]:
    """Return the Monday-to-Monday range (end exclusive) of the latest week whose Sunday is on or before ``today``."""
    tomorrow = today + timedelta(days=1)
    end = tomorrow - timedelta(days=tomorrow.weekday())
    return end - timedelta(weeks=1), end


def filter_by_local_dates(
    hourly: DataFrame, start: date | None, end: date, tz: str | None = None
) -> DataFrame:
    """Filter hourly rows to the local dates from ``start`` (inclusive, optional) to ``end`` (exclusive)."""

    def to_midnight_expr(day: date) -> str:
        return (
            clock.timestamp_literal(clock.local_midnight(day))
            if tz is None
            else day_start(f"DATE '{day}'", tz)
        )

    filtered = hourly.filter(f"hour_utc < {to_midnight_expr(end)}")
    return (
        filtered.filter(f"hour_utc >= {to_midnight_expr(start)}") if start else filtered
    )


def format_time_of_day(hour: str, minute: str) -> str:
    """Return SQL that formats a time of day as ``HH:MM``."""
    return f"concat(lpad(string({hour}), 2, '0'), ':', lpad(string({minute}), 2, '0'))"


def with_hour_lines(hourly: DataFrame, tz: str | None = None) -> DataFrame:
    """Add the formatted report ``line`` to each hourly row; null for inactive hours."""
    line = format_template(
        HOUR_LINE_TEMPLATE,
        choice_at(WEEKDAYS, clock.local_weekday("hour_utc", tz)),
        format_time_of_day(
            clock.local_hour("hour_utc", tz), clock.local_minute("hour_utc", tz)
        ),
        one_decimal("avg_occupancy"),
        "max_occupancy",
        one_decimal("(avg_dwell_seconds / 60)"),
        "total_entries",
    )
    return hourly.selectExpr("*", f"IF({IS_ACTIVE}, {line}, NULL) AS line")


def report_rows(
    hourly: DataFrame, zone_metadata: DataFrame, tz: str | None = None
) -> DataFrame:
    """Return hourly rows with zone name, camera name and report line, sorted by zone name and time."""
    metric_cols = [
        "avg_occupancy",
        "max_occupancy",
        "avg_dwell_seconds",
        "total_entries",
    ]
    enriched = hourly.join(zone_metadata, "zone_id").selectExpr(
        "zone_id", "zone_name", "camera_name", "hour_utc", *metric_cols
    )
    return with_hour_lines(
        enriched.orderBy(F.asc_nulls_last("zone_name"), "zone_id", "hour_utc"), tz
    )


def zone_sections(
    hourly: DataFrame, zone_metadata: DataFrame, tz: str | None = None
) -> DataFrame:
    """Build a section for each week and zone with data: a header and one line per active hour.

    ``position`` orders a week's sections by zone name.
    """
    header = format_template(SECTION_HEADER, shown("zone_name"), shown("camera_name"))
    section_keys = to_columns(
        "zone_id", f"{clock.week_start('hour_utc', tz)} AS start_date"
    )
    section_metadata = (
        hourly.select(*section_keys).distinct().join(zone_metadata, "zone_id")
    )
    # Sort only the names and format the metrics after repartitioning, to minimise the text shuffled.
    return (
        with_hour_lines(hourly.repartition("zone_id"), tz)
        .groupBy(*section_keys)
        .agg(
            *to_columns(
                f"{concat_ordered('line', 'hour_utc')} AS lines",
                "count(line) AS hour_lines",
            )
        )
        .join(
            with_row_numbers(
                section_metadata, ["zone_name", "zone_id"], "position", ["start_date"]
            ),
            ["zone_id", "start_date"],
        )
        .selectExpr(
            "zone_id",
            "start_date",
            "date_add(start_date, 7) AS end_date",
            "position",
            f"concat_ws('\\n', {header}, nullif(lines, '')) AS report_text",
            "hour_lines",
        )
    )


def report_entries(
    sections: DataFrame, sections_table: str, generated_at: datetime
) -> DataFrame:
    """Build one weekly reports table row per week in ``sections``, referencing their rows in ``sections_table``.

    Report size grows with the number of cameras, so sections are never concatenated into a single value.
    """
    reference = format_template(
        REPORT_REFERENCE, "count", quoted(sections_table), "start_date"
    )
    return (
        sections.groupBy(*WEEK_KEY)
        .count()
        .selectExpr(
            *WEEK_KEY,
            f"{reference} AS report_text",
            "'completed' AS status",
            f"{clock.timestamp_literal(generated_at)} AS generated_at",
            f"{quoted(sections_table)} AS parts_table",
        )
    )
