"""Tests for weekly reports and site summaries."""

from __future__ import annotations

from datetime import date

import pytest

from footfall.jobs import reports as jobs
from footfall.operators import reports
from footfall.plans.reports import weekly_report_narrative
from footfall.plans.trends import PEAK_MOMENTS_SQL
from footfall.sources.tables import REPORT_SECTIONS, SITE_SUMMARIES, WEEKLY_REPORTS
from tests.compare import rows, run_sql
from tests.made_up import at, camera, make_hourly_row, zone

MONDAY = date(2025, 3, 3)
SUNDAY = date(2025, 3, 9)
NEXT_MONDAY = date(2025, 3, 10)


@pytest.fixture
def warehouse(stocked):
    return stocked(
        cameras=[camera(name=None, tenant_id=None)],
        zones=[zone(1, name="Till"), zone(2, name="Door")],
        hourly_metrics=[
            make_hourly_row(at(days=-7), total_entries=2),
            make_hourly_row(at(), avg_occupancy=2.45, avg_dwell_seconds=-1.0),
            make_hourly_row(at(days=-1), avg_occupancy=0.25, max_occupancy=7),
            make_hourly_row(
                at(), 2, avg_occupancy=0.04, max_occupancy=0, total_entries=0
            ),
        ],
        weekly_reports=[
            dict(
                start_date=MONDAY,
                end_date=date(2025, 3, 5),
                report_text="kept",
                status="draft",
            ),
            dict(
                start_date=MONDAY,
                end_date=NEXT_MONDAY,
                report_text="old",
                generated_at=at(),
            ),
        ],
    )


@pytest.mark.parametrize(
    ("day", "start"), [(8, date(2025, 2, 24)), (9, MONDAY), (10, MONDAY), (15, MONDAY)]
)
def test_report_week_ends_on_latest_sunday(day, start):
    assert reports.report_week(date(2025, 3, day))[0] == start


def test_write_report_overwrites_only_target_week(warehouse):
    for _ in range(2):
        jobs.write_report(warehouse, SUNDAY)
    expected = (
        "**Zona: Door (None)**\n\n**Zona: Till (None)**\n"
        "- Friday, 07:00: Ocupación Promedio: 0.2, Ocupación Máxima: 7, Estancia Promedio: 1.5 min, Total Entradas: 3\n"
        "- Saturday, 07:00: Ocupación Promedio: 2.5, Ocupación Máxima: 2, Estancia Promedio: -0.0 min, "
        "Total Entradas: 3"
    )
    unchanged_row, updated_row = rows(warehouse.read(WEEKLY_REPORTS))
    assert unchanged_row == (MONDAY, date(2025, 3, 5), "kept", "draft", None, None)
    sections_reference = "Informe en 2 secciones: véase la tabla report_sections, start_date = 2025-03-03."
    assert updated_row[:4] == (MONDAY, NEXT_MONDAY, sections_reference, "completed")
    assert "\n\n".join(jobs.read_report(warehouse, MONDAY, NEXT_MONDAY)) == expected
    assert list(jobs.read_report(warehouse, MONDAY, date(2025, 3, 5))) == ["kept"]
    assert updated_row[4] > at()
    assert rows(warehouse.read(REPORT_SECTIONS), "position", "zone_id") == [
        (1, 2),
        (2, 1),
    ]


@pytest.mark.parametrize("job", [jobs.write_report, jobs.write_summary])
def test_empty_week_writes_nothing(warehouse, job):
    job(warehouse, date(2025, 1, 1))
    assert warehouse.folder.matching("[a-z]*") == []


def test_rebuild_skips_current_week_before_sunday(warehouse):
    reports_df = jobs.rebuild_reports(warehouse, "2025-03-09T04:59:59Z")
    assert rows(reports_df, "start_date", "zone_sections") == [
        (date(2025, 2, 24), 1),
        (MONDAY, None),
        (MONDAY, None),
    ]
    assert rows(
        warehouse.read(WEEKLY_REPORTS).filter("status IS NULL"), "report_text"
    ) == [("old",)]


def test_20mb_report_round_trips_all_sections_in_order(stocked):
    names = [f"{i:03} {'x' * 200_000}" for i in range(100)]
    zones = [zone(zone_id, name=name) for zone_id, name in enumerate(reversed(names))]
    warehouse = stocked(
        cameras=[camera()],
        zones=zones,
        hourly_metrics=[make_hourly_row(at(), row["id"]) for row in zones],
    )
    jobs.write_report(warehouse, SUNDAY)
    headers = [
        section.split("\n")[0]
        for section in jobs.read_report(warehouse, MONDAY, NEXT_MONDAY)
    ]
    assert headers == [f"**Zona: {name} (Camera 1)**" for name in names]


def test_summary_includes_weekly_metrics(warehouse):
    jobs.write_summary(warehouse, SUNDAY)
    ((text,),) = rows(warehouse.read(SITE_SUMMARIES), "report_text")
    for expected_phrase in (
        "# Harbour (cliente sin asignar): semana del 2025-03-03 al 2025-03-09",
        "Se registraron 6 entradas",
        "más lleno el sábado a las 07:00",
        "subieron un 50.0%",
        "1. Till, el viernes a las 07:00: ocupación máxima de 7.",
        "se queda más en Till: 0.7 min",
        "promoción el viernes a las 07:00",
    ):
        assert expected_phrase in text
    assert list(jobs.read_report(warehouse, MONDAY, NEXT_MONDAY)) == [text]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_each_site_with_data_has_summary_with_peak_occupancy(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    peaks = run_sql(
        input_dir,
        f"FROM ({PEAK_MOMENTS_SQL}) WHERE position = 1 AND week_start = '2025-02-24'",
    ).to_pylist()
    summaries_by_site = {
        row[:2]: row[-1] for row in rows(weekly_report_narrative(spark, input_dir))
    }
    assert len(summaries_by_site) == len(peaks)
    for peak in peaks:
        max_occupancy = peak["max_occupancy"]
        expected_phrase = (
            f"ocupación máxima de {max_occupancy}."
            if max_occupancy > 0
            else "Ninguna zona llegó a estar ocupada."
        )
        assert expected_phrase in summaries_by_site[peak["tenant_id"], peak["location"]]
