"""Tests comparing geometry, time and text expressions with their Python equivalents."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import pytest

from footfall.functions import clock, geometry, text
from footfall.operators import outlines
from footfall.sources.tables import FRAMES, ZONES
from tests import by_hand
from tests.compare import rows
from tests.made_up import SQUARE, at, frame, make_dataframe, zone


def test_point_in_polygon_matches_reference_on_random_polygons_with_boundary_points(
    spark,
):
    rng = random.Random(3)
    zones = [
        zone(n, [(rng.randint(0, 6), rng.randint(0, 6)) for _ in range(n % 9)])
        for n in range(200)
    ]
    inside_df = (
        make_dataframe(spark, ZONES, zones)
        .selectExpr(
            "id",
            f"{geometry.outline('polygon')} AS outline",
            "explode(sequence(0, 168)) AS n",
        )
        .filter(geometry.contains("outline", "(n % 13 / 2)", "(n div 13 / 2)"))
    )
    points = [(n % 13 / 2, n // 13 / 2) for n in range(169)]
    expected = [
        (z["id"], n)
        for z in zones
        for n, xy in enumerate(points)
        if by_hand.is_inside(z["polygon"], *xy)
    ]
    assert rows(inside_df, "id", "n") == expected


def test_centroid_is_area_weighted_and_independent_of_winding_order(spark):
    l_shape = [(-9, 0), (-3, 0), (-3, 2), (-7, 2), (-7, 6), (-9, 6)]
    line = [(0, 0), (1, 1), (2, 2)]
    zones = [
        zone(1, l_shape),
        zone(2, [l_shape[-1], *l_shape[::-1]], name=None),
        zone(3, line),
        zone(4, None),
    ]
    assert rows(outlines.label_positions(make_dataframe(spark, ZONES, zones))) == [
        (1, 20.0, -6.8, 2.2, -6, 2, "Zone 1: Zone 1"),
        (2, 20.0, -6.8, 2.2, -6, 2, "Zone 2: None"),
        (3, 0.0, None, None, None, None, "Zone 3: Zone 3"),
        (4, None, None, None, None, None, "Zone 4: Zone 4"),
    ]


def test_zones_intersect_by_shared_vertex_or_containment_but_not_by_bounding_box(spark):
    zones = [
        zone(1, SQUARE),
        zone(2, [(10, 10), (20, 10), (10, 20)]),
        zone(3, [(100, 100), (400, 100), (400, 400)]),
        zone(4, [(100, 200), (100, 400), (300, 400)]),
        zone(5, SQUARE, camera_id=None),
        zone(6, [(0, 0), (50, 50), (100, 0), (100, 100), (50, 50), (0, 100)]),
    ]
    assert rows(outlines.audit_polygons(make_dataframe(spark, ZONES, zones))) == [
        (1, "ok", 2),
        (2, "ok", 1),
        (3, "ok", 1),
        (4, "ok", 0),
        (5, "ok", 0),
        (6, "self_crossing", None),
    ]


def format_values(spark, formatter, values: list[float]) -> list[str]:
    indexed_df = spark.createDataFrame(enumerate(values), "n long, v double")
    return [formatted for _, formatted in rows(indexed_df, "n", formatter("v"))]


def test_one_decimal_matches_python_float_rounding(spark):
    ties = [sign * n / 20 for n in range(400) for sign in (1.0, -1.0)]
    values = [
        *ties,
        *(math.nextafter(v, toward) for v in ties for toward in (-99, 99)),
        1e15 + 0.25,
        123456789.95,
        1e20,
    ]
    assert format_values(spark, text.one_decimal, values) == [
        f"{value:.1f}" for value in values
    ]


def test_minutes_and_seconds_rounds_down(spark):
    actual = format_values(
        spark, text.minutes_and_seconds, [0.0, 59.99, 60.0, 125.5, -0.5, -61.0, 7200.25]
    )
    assert actual == [
        "0m 0s",
        "0m 59s",
        "1m 0s",
        "2m 5s",
        "-1m 59s",
        "-2m 59s",
        "120m 0s",
    ]


def test_calendar_fields_before_and_after_epoch(spark):
    midnights = (clock.EPOCH + timedelta(hours=5), at(hours=41))
    times = [
        midnight + timedelta(microseconds=offset)
        for midnight in midnights
        for offset in (-1, 0)
    ]
    extractors = (
        clock.local_date,
        clock.local_hour,
        clock.local_weekday,
        clock.week_start,
        clock.iso_utc,
    )
    actual = rows(
        make_dataframe(spark, FRAMES, [frame(ts) for ts in times]),
        *(fn("frame_ts") for fn in extractors),
    )
    for ts, row in zip(times, actual, strict=True):
        local_ts = ts.astimezone(clock.LOCAL_ZONE)
        monday = local_ts.date() - timedelta(days=local_ts.weekday())
        assert row == (
            local_ts.date(),
            local_ts.hour,
            local_ts.isoweekday(),
            monday,
            f"{ts:%Y-%m-%dT%H:%M:%S.%f}Z",
        )


@pytest.mark.parametrize(
    "written",
    ["2025-03-08T07:59:59", "2025-03-08T12:00:00Z", "2025-03-08T18:10:00+05:45"],
)
def test_timestamp_string_is_truncated_to_hour(written):
    assert clock.truncate_to_hour(written) == at()
