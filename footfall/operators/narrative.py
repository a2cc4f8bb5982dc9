"""The weekly executive summary of each site, in Spanish Markdown.

Every sentence is rendered from a template using metrics computed in Spark, so the text needs no external
service, only states numbers that come from the data, and is deterministic.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from footfall.functions import to_columns
from footfall.functions.text import (
    format_template,
    concat_ordered,
    one_decimal,
    choice_at,
    quoted,
)
from footfall.operators import trends
from footfall.operators.ordered import with_row_numbers
from footfall.operators.reports import format_time_of_day, filter_by_local_dates
from footfall.operators.sites import SITE_KEY

DAY_NAMES = ("lunes", "martes", "miércoles", "jueves", "viernes", "sábado", "domingo")

SUMMARY_TEMPLATE = """# {} (cliente {}): semana del {} al {}

## Resumen general
{}

## Picos de congestión
{}

## Patrones de estancia
{}

## Recomendaciones
{}"""

OVERVIEW_TEMPLATE = "Se registraron {} entradas, con {} personas de media por zona. El local estuvo más lleno {}, con {}."
TREND_TEMPLATE = "A igualdad de horas, las entradas {} frente a la semana anterior."
PEAK_TEMPLATE = "{}. {}, {}: ocupación máxima de {}."
LONGEST_STAY_TEMPLATE = "La gente se queda más en {}: {} min de media."
SHORTEST_STAY_TEMPLATE = "La zona de paso más rápido es {}: {} min."
STAFFING_TEMPLATE = "- Refuerce el turno {}, la hora de mayor ocupación."
PROMOTION_TEMPLATE = (
    "- Pruebe una promoción {}, la hora abierta más tranquila entre semana."
)


def site_summaries(
    hourly: DataFrame, zone_dim: DataFrame, start: date, tz: str | None = None
) -> DataFrame:
    """Build a summary for each site with data in the week from Monday ``start``: trend, peaks, stays and advice."""
    end = start + timedelta(weeks=1)
    current_week = filter_by_local_dates(hourly, start, end, tz)
    zone_to_site = zone_dim.selectExpr("zone_id", *SITE_KEY)
    sections = [
        _summarize_traffic(current_week, zone_dim, tz),
        _summarize_trend(
            filter_by_local_dates(hourly, start - timedelta(weeks=1), end, tz),
            zone_to_site,
            tz,
        ),
        _summarize_peaks(current_week, zone_dim, tz),
        _summarize_stays(current_week, zone_dim, zone_to_site, tz),
    ]
    # Union and regroup instead of joining, so sites with a null tenant or location also match.
    all_sections = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), sections
    )
    report_text = format_template(
        SUMMARY_TEMPLATE,
        "coalesce(location, 'Local sin nombre')",
        "coalesce(string(tenant_id), 'sin asignar')",
        quoted(str(start)),
        quoted(str(end - timedelta(days=1))),
        "concat_ws(' ', overview, coalesce(trend, 'No hay horas comparables en la semana anterior.'))",
        "coalesce(peaks, 'Ninguna zona llegó a estar ocupada.')",
        "coalesce(stays, 'No se midieron estancias.')",
        "coalesce(advice, '- Compruebe las cámaras del local: no registraron entradas.')",
    )
    summaries = (
        all_sections.groupBy(*SITE_KEY)
        .agg(
            *to_columns(
                *(
                    f"max({name}) AS {name}"
                    for name in all_sections.columns
                    if name not in SITE_KEY
                )
            )
        )
        .selectExpr(
            *SITE_KEY,
            f"DATE '{start}' AS start_date",
            f"DATE '{end}' AS end_date",
            f"{report_text} AS report_text",
        )
    )
    return with_row_numbers(summaries, SITE_KEY, "position")


def _format_slot(slot_col: str) -> str:
    time_of_day = format_time_of_day(
        f"{slot_col}.local_hour", f"{slot_col}.local_minute"
    )
    return format_template(
        "el {} a las {}", choice_at(DAY_NAMES, f"{slot_col}.weekday"), time_of_day
    )


def _format_zone_name(struct_col: str) -> str:
    return (
        f"coalesce(trim({struct_col}.zone_name), concat('zona ', {struct_col}.zone_id))"
    )


def _summarize_traffic(
    current_week: DataFrame, zone_dim: DataFrame, tz: str | None
) -> DataFrame:
    overview = format_template(
        OVERVIEW_TEMPLATE,
        "entries",
        one_decimal("mean_occupancy"),
        _format_slot("busiest"),
        one_decimal("busiest.mean_occupancy"),
    )
    advice = f"concat_ws('\\n', {format_template(STAFFING_TEMPLATE, _format_slot('busiest'))}, {format_template(PROMOTION_TEMPLATE, _format_slot('quietest'))})"
    slot_fields = "mean_occupancy, weekday, local_hour, local_minute"
    return (
        trends.site_slots(current_week, zone_dim, tz)
        .groupBy(*SITE_KEY)
        .agg(
            *to_columns(
                "sum(entries) AS entries",
                "sum(mean_occupancy * zone_hours) / sum(zone_hours) AS mean_occupancy",
                f"min(struct(-mean_occupancy AS depth, {slot_fields})) AS busiest",
                f"min(IF(weekday <= 5 AND entries > 0, struct({slot_fields}), NULL)) AS quietest",
            )
        )
        .selectExpr(
            *SITE_KEY,
            f"{overview} AS overview",
            f"IF(entries > 0, {advice}, NULL) AS advice",
        )
    )


def _summarize_trend(
    two_weeks: DataFrame, zone_to_site: DataFrame, tz: str | None
) -> DataFrame:
    change_text = format_template(
        "{} un {}%",
        "IF(change > 0, 'subieron', 'bajaron')",
        one_decimal("abs(change * 100)"),
    )
    trend_text = format_template(
        TREND_TEMPLATE, f"IF(change = 0, 'no cambiaron', {change_text})"
    )
    return (
        trends.week_over_week(two_weeks, tz)
        .join(zone_to_site, "zone_id")
        .groupBy(*SITE_KEY)
        .agg(
            *to_columns(
                "try_divide(sum(entries - previous_entries), sum(previous_entries)) AS change"
            )
        )
        .selectExpr(*SITE_KEY, f"IF(change IS NULL, NULL, {trend_text}) AS trend")
    )


def _summarize_peaks(
    current_week: DataFrame, zone_dim: DataFrame, tz: str | None
) -> DataFrame:
    peak_text = format_template(
        PEAK_TEMPLATE,
        "peak.position",
        _format_zone_name("peak"),
        _format_slot("peak"),
        "peak.max_occupancy",
    )
    return (
        trends.peak_moments(current_week.filter("max_occupancy > 0"), zone_dim, tz=tz)
        .selectExpr(
            *SITE_KEY, f"struct(*, {', '.join(trends.local_slot_columns(tz))}) AS peak"
        )
        .groupBy(*SITE_KEY)
        .agg(*to_columns(f"{concat_ordered(peak_text, 'peak.position')} AS peaks"))
    )


def _summarize_stays(
    current_week: DataFrame,
    zone_dim: DataFrame,
    zone_to_site: DataFrame,
    tz: str | None,
) -> DataFrame:
    longest_text = format_template(
        LONGEST_STAY_TEMPLATE,
        _format_zone_name("longest"),
        one_decimal("longest.stay_minutes"),
    )
    shortest_text = format_template(
        SHORTEST_STAY_TEMPLATE,
        _format_zone_name("shortest"),
        one_decimal("shortest.stay_minutes"),
    )
    zone_struct = "struct(stay_minutes, zone_id, zone_name)"
    return (
        trends.stay_profile(current_week, zone_dim, tz)
        .filter("stay_minutes > 0")
        .join(zone_to_site, "zone_id")
        .groupBy(*SITE_KEY)
        .agg(
            *to_columns(
                f"max({zone_struct}) AS longest", f"min({zone_struct}) AS shortest"
            )
        )
        .selectExpr(
            *SITE_KEY,
            f"concat_ws(' ', {longest_text}, IF(shortest = longest, NULL, {shortest_text})) AS stays",
        )
    )
