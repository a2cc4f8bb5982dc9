"""Tests for validating and applying configuration documents."""

from __future__ import annotations

import json

import pytest

from footfall import Warehouse
from footfall.jobs.config import sync_config
from footfall.plans import config as queries
from footfall.sources.documents import read_config_files
from footfall.sources.tables import (
    CAMERAS,
    CONFIG_DOCS,
    REFUSED_CONFIG_DOCS,
    TENANTS,
    ZONE_THRESHOLDS,
    ZONES,
)
from tests import by_hand, made_up
from tests.compare import sort_nulls_first, rows
from tests.made_up import at, box, camera, config_docs, zone


def make_zone_config(**fields) -> dict:
    return make_camera_config(zones=[dict(id=1) | fields])


def make_camera_config(**fields) -> dict:
    return {"tenants": [{"id": 1, "cameras": [dict(id=1) | fields]}]}


def to_table_rows(table, rows_by_table: dict[str, list[dict]]) -> list[tuple]:
    return sort_nulls_first(
        tuple(map(row.get, table.columns)) for row in rows_by_table[table.name]
    )


# Synthetic documents keyed by expected validation status. Most are deliberately invalid.
DOCUMENTS = {
    "malformed": [
        "",
        "[]",
        '{"tenants": [{"id": 1}]',
        '{"tenants": [{"id": 1}]} {}',
        "{'tenants': []}",
    ],
    "empty": [{}, {"tenants": None}, {"tenants": []}, {"Tenants": [{"id": 1}]}],
    "invalid": [
        {"tenants": {}},
        {"tenants": "[]"},
        {"tenants": [None]},
        {"tenants": [[{"id": 1}]]},
        {"tenants": [{"id": "1"}]},
        {"tenants": [{"id": 2**63}]},
        {"tenants": [{"id": 1, "cameras": None}]},
        make_camera_config(id=None),
        make_camera_config(fps=2**31),
        make_camera_config(fps=25.0),
        make_camera_config(location=5),
        make_zone_config(name=["x"]),
        make_zone_config(metrics="dwell"),
        make_zone_config(metrics=["dwell", None]),
        make_zone_config(polygon=[[0, 0, 0]]),
        make_zone_config(polygon=[[0, "0"]]),
        make_zone_config(polygon=[None]),
        make_zone_config(thresholds={"occupancy": 3}),
        make_zone_config(thresholds=[{"threshold": 3}]),
        make_zone_config(thresholds=[{"metric": "dwell", "threshold": "3"}]),
        make_zone_config(thresholds=[{"metric": "dwell"}, {"metric": "dwell"}]),
    ],
    "ok": [
        make_camera_config(
            id=7,
            name=" New ",
            zones=[{"id": 7, "thresholds": [{"metric": "dwell", "threshold": 1}]}],
        ),
        make_camera_config(
            id=7,
            fps=None,
            zones=[
                {"id": 7, "name": "first"},
                {"id": 7, "metrics": None, "polygon": []},
            ],
        ),
        make_zone_config(
            polygon=[[0, 0], [50.5, 0], [0, 1e2]],
            thresholds=[{"metric": "dwell"}, {"metric": "Dwell"}],
        ),
        make_camera_config(
            id=7,
            zones=[
                {
                    "id": 3,
                    "polygon": made_up.SQUARE,
                    "ghost_timeout_minutes": None,
                    "note": {},
                }
            ],
        ),
        '{"tenants": null, "tenants": [{"id": "x", "id": 5, "name": "Five"}, {"id": 5}]}',
    ],
}


@pytest.fixture(scope="module", params=["sample", "made up"])
def folder(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return data_dir
    return made_up.export(
        tmp_path_factory.mktemp("config"),
        config_docs=config_docs(
            *(body for bodies in DOCUMENTS.values() for body in bodies)
        ),
        tenants=[dict(id=1, name="One")],
        cameras=[camera(1), camera(2, created_at=at())],
        zones=[zone(1, created_at=at()), zone(2), zone(3)],
        zone_thresholds=[
            dict(zone_id=zone_id, metric="occupancy", threshold=4.0)
            for zone_id in (1, 2, 3)
        ],
        tracks=[
            box(at(), 10, 10),
            box(at(), 10, 10),
            box(at(), 90, 90, None, 1),
            box(at(), 5, 5, camera_id=7),
        ],
    )


def test_validation_assigns_expected_status_to_each_document(spark, tmp_path):
    cases = [(body, status) for status, bodies in DOCUMENTS.items() for body in bodies]
    export_dir = made_up.export(
        tmp_path, config_docs=config_docs(*(body for body, _ in cases))
    )
    assert [row[1] for row in rows(queries.config_validation(spark, export_dir))] == [
        status for _, status in cases
    ]


def test_validation_counts_entries(spark, folder):
    def build_expected_row(row: dict) -> tuple:
        status = by_hand.get_document_status(row["body"])
        counts = [None] * 4
        if status == "ok":
            entries = [json.loads(row["body"])]
            for level, key in enumerate(("tenants", "cameras", "zones", "thresholds")):
                entries = [child for entry in entries for child in entry.get(key, [])]
                counts[level] = len(entries)
        return row["doc_id"], status, *counts

    expected = sort_nulls_first(
        map(build_expected_row, by_hand.table(folder, "config_docs"))
    )
    assert rows(queries.config_validation(spark, folder)) == expected


def test_sync_is_idempotent_and_matches_reference_merge(spark, folder, tmp_path):
    expected = by_hand.apply_config_documents(folder)
    statuses = [
        (row["doc_id"], by_hand.get_document_status(row["body"]))
        for row in by_hand.table(folder, "config_docs")
    ]
    warehouse = Warehouse(spark, tmp_path, folder)
    for _ in range(2):
        sync_config(warehouse, warehouse.read(CONFIG_DOCS))
        for table in (TENANTS, CAMERAS, ZONES, ZONE_THRESHOLDS):
            assert rows(warehouse.read(table)) == to_table_rows(table, expected)
        rejected_docs = rows(warehouse.read(REFUSED_CONFIG_DOCS), "doc_id", "reason")
        assert rejected_docs == sort_nulls_first(
            row for row in statuses if row[1] != "ok"
        )


def test_sync_query_returns_zones_with_latest_names_and_threshold_counts(spark, folder):
    merged = by_hand.apply_config_documents(folder)
    tenants, cameras = (
        {row["id"]: row["name"] for row in merged[name]}
        for name in ("tenants", "cameras")
    )
    threshold_zone_ids = [
        threshold["zone_id"] for threshold in merged["zone_thresholds"]
    ]
    actual = rows(
        queries.config_sync(spark, folder),
        "zone_id",
        "tenant_name",
        "camera_name",
        "threshold_count",
    )
    assert actual == sort_nulls_first(
        (
            row["id"],
            tenants.get(row["tenant_id"]),
            cameras.get(row["camera_id"]),
            threshold_zone_ids.count(row["id"]),
        )
        for row in merged["zones"]
    )


def test_camera_upsert_reports_change_type(spark, folder):
    existing = {row["id"]: row for row in by_hand.table(folder, "cameras")}

    def get_change_type(row: dict) -> str:
        return (
            "inserted"
            if row["id"] not in existing
            else "unchanged" if existing[row["id"]] == row else "updated"
        )

    expected = (
        (*map(row.get, CAMERAS.columns), get_change_type(row))
        for row in by_hand.apply_config_documents(folder)["cameras"]
    )
    assert rows(queries.config_cameras_upsert(spark, folder)) == sort_nulls_first(
        expected
    )


def test_thresholds_can_be_replaced_independently(spark, folder):
    expected = to_table_rows(ZONE_THRESHOLDS, by_hand.apply_config_documents(folder))
    assert rows(queries.config_thresholds_replace(spark, folder)) == expected


def test_zone_redraw_impact_counts_added_and_removed_boxes(spark, folder):
    centres = {
        (row["camera_id"], row["frame_ts"], row["box_no"]): (
            (row["x1"] + row["x2"]) / 2,
            (row["y1"] + row["y2"]) / 2,
        )
        for row in by_hand.table(folder, "tracks")
    }

    def find_boxes_in_zone(zone_row: dict) -> set:
        camera_box_keys = (key for key in centres if key[0] == zone_row["camera_id"])
        return {
            key
            for key in camera_box_keys
            if by_hand.is_inside(zone_row["polygon"], *centres[key])
        }

    updated_zones = {
        row["id"]: row for row in by_hand.apply_config_documents(folder)["zones"]
    }
    expected = []
    for old_zone in by_hand.table(folder, "zones"):
        new_zone = updated_zones[old_zone["id"]]
        if (old_zone["camera_id"], old_zone["polygon"]) != (
            new_zone["camera_id"],
            new_zone["polygon"],
        ):
            before = find_boxes_in_zone(old_zone)
            after = find_boxes_in_zone(new_zone)
            expected.append(
                (
                    old_zone["id"],
                    len(before),
                    len(after),
                    len(after - before),
                    len(before - after),
                )
            )
    assert expected
    assert rows(queries.zone_redraw_impact(spark, folder)) == sort_nulls_first(expected)


def test_json_and_yaml_files_are_applied_in_filename_order(spark, stocked, tmp_path):
    pytest.importorskip("yaml")
    config_dir = tmp_path / "files"
    config_dir.mkdir()
    (config_dir / "1.json").write_text(json.dumps(make_camera_config(name="from JSON")))
    (config_dir / "2.yaml").write_text(
        "tenants:\n  - id: 1\n    cameras:\n      - {id: 1, name: Terraza}\n"
    )
    (config_dir / "3.yml").write_text("tenants: [")
    warehouse = stocked()
    sync_config(warehouse, read_config_files(spark, config_dir))
    assert rows(warehouse.read(CAMERAS), "id", "name", "fps") == [(1, "Terraza", 30)]
    assert rows(warehouse.read(REFUSED_CONFIG_DOCS), "doc_id", "reason") == [
        (3, "malformed")
    ]
