"""Alert notification formatting. Builds outbox rows only; this module does not send them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions import clock
from footfall.functions.text import (
    format_template,
    escape_markup,
    minutes_and_seconds,
    quoted,
    shown,
    whole,
)

# Icon and accent colour per alert level. Any level other than 'critical' uses the warning style.
CRITICAL_ICON, CRITICAL_COLOUR = "🚨", "#DC2626"
WARNING_ICON, WARNING_COLOUR = "⚠️", "#F59E0B"

# Subject template and title per metric.
OCCUPANCY_SUBJECT = "{} Alerta de Ocupación: {} personas en {}"
OCCUPANCY_TITLE = "Alta Ocupación Detectada"
DWELL_SUBJECT = "{} Alerta de Permanencia: {} en {}"
DWELL_TITLE = "Tiempo de Permanencia Extendido"
OTHER_SUBJECT = "{} Alerta del Sistema"
OTHER_TITLE = "Alerta Detectada"

# Message template and recommendation per metric.
OCCUPANCY_MESSAGE = (
    "Hay {} personas en la zona {}, vista por la cámara {}. El umbral es {}."
)
OCCUPANCY_ADVICE = (
    "Abra otro punto de atención o reparta a los clientes entre las zonas libres."
)
DWELL_MESSAGE = "La estancia media reciente es de {} en la zona {}, vista por la cámara {}. El umbral es {}."
DWELL_ADVICE = (
    "Pase por la zona y compruebe si hay pedidos atrasados o clientes sin atender."
)
OTHER_MESSAGE = (
    "El valor llegó a {} en la zona {}, vista por la cámara {}. El umbral es {}."
)
OTHER_ADVICE = "Consulte el panel en vivo de la zona."

HTML_BODY = (
    '<!DOCTYPE html><html lang="es"><meta charset="utf-8"><body style="font-family: sans-serif">'
    '<h2 style="color: {}">{} {}</h2><p>{}</p><p><em>{}</em></p><p><small>{}</small></p></body></html>'
)


def build_notifications(alerts: DataFrame) -> DataFrame:
    """Build an outbox row for each exceeded rule or triggered alert log row."""
    zone = shown("zone_name")
    camera = shown("camera_name")
    people = whole("value")
    duration = minutes_and_seconds("value")
    threshold = f"IF(threshold % 1 = 0, {whole('threshold')}, string(threshold))"
    dwell_threshold = format_template(
        "{} ({} s)", minutes_and_seconds("threshold"), threshold
    )
    subject = _case_by_metric(
        format_template(OCCUPANCY_SUBJECT, "icon", people, zone),
        format_template(DWELL_SUBJECT, "icon", duration, zone),
        format_template(OTHER_SUBJECT, "icon"),
    )
    message = _case_by_metric(
        format_template(OCCUPANCY_MESSAGE, people, zone, camera, threshold),
        format_template(DWELL_MESSAGE, duration, zone, camera, dwell_threshold),
        format_template(OTHER_MESSAGE, "value", zone, camera, threshold),
    )
    html = format_template(
        HTML_BODY,
        "colour",
        "icon",
        "title",
        escape_markup("message"),
        "recommendation",
        clock.iso_utc("check_ts"),
    )
    return (
        alerts.selectExpr(
            "*",
            f"IF(level = 'critical', '{CRITICAL_ICON}', '{WARNING_ICON}') AS icon",
            f"IF(level = 'critical', '{CRITICAL_COLOUR}', '{WARNING_COLOUR}') AS colour",
            f"{_case_by_metric(*map(quoted, (OCCUPANCY_TITLE, DWELL_TITLE, OTHER_TITLE)))} AS title",
            f"{message} AS message",
            f"{_case_by_metric(*map(quoted, (OCCUPANCY_ADVICE, DWELL_ADVICE, OTHER_ADVICE)))} AS recommendation",
        )
    ).selectExpr(
        "zone_id",
        "metric",
        "check_ts",
        "value",
        "colour",
        f"{subject} AS subject",
        "title",
        "message",
        "recommendation",
        f"{html} AS html",
    )


def _case_by_metric(occupancy: str, dwell: str, other: str) -> str:
    return f"CASE metric WHEN 'occupancy' THEN {occupancy} WHEN 'dwell' THEN {dwell} ELSE {other} END"
