"""Validate configuration documents and merge their entries into the stored tables.

A document nests tenants, their cameras, the cameras' zones and the zones' alert thresholds. It is
applied in full or not at all. If an id appears more than once, the last entry replaces the earlier
ones entirely.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns, once
from footfall.functions import strict_json as js
from footfall.functions.strict_json import field, cast_variant
from footfall.operators.ordered import over

# Defaults for missing keys. An explicit null stays null.
DEFAULT_FPS = 30
DEFAULT_GHOST_TIMEOUT_MINUTES = 60

# Maps each nesting level to the JSON key of its array in the parent, outermost first.
LEVELS = {
    "tenant": "tenants",
    "camera": "cameras",
    "zone": "zones",
    "threshold": "thresholds",
}


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add the parsed ``tenants`` and the ``status``: ``malformed``, ``empty``, ``invalid`` or ``ok``."""
    status = f"""CASE WHEN is_malformed THEN 'malformed'
        WHEN {js.is_missing_or_null("tenants")} OR size({js.items("tenants")}) = 0 THEN 'empty'
        WHEN {_is_valid_expr()} THEN 'ok' ELSE 'invalid' END"""
    return js.parse_json_fields(documents, "body", tenants="tenants").selectExpr(
        "*", once(status=status)
    )


def _is_valid_expr() -> str:
    def check_optional(entry: str, **validators: Callable[[str], str]) -> list[str]:
        return [
            f"({js.is_missing_or_null(field(entry, key))} OR {check(field(entry, key))})"
            for key, check in validators.items()
        ]

    def check_children(parent: str | None, level: str, *conditions: str) -> str:
        children = _child_field_expr(parent, level)
        return f"({children} IS NULL OR {js.is_list_of(children, level, ' AND '.join(conditions))})"

    def has_id(entry: str) -> str:
        return js.is_long(field(entry, "id"))

    def is_string_list(value: str) -> str:
        return js.is_list_of(value, "word", js.is_string("word"))

    def is_polygon(value: str) -> str:
        is_pair = f"{js.is_list_of('vertex', 'n', js.is_number('n'))} AND size({js.items('vertex')}) = 2"
        return js.is_list_of(value, "vertex", is_pair)

    metrics = f"transform({_child_array_expr('zone', 'threshold')}, t -> {cast_variant(field('t', 'metric'), 'string')})"
    thresholds_valid = check_children(
        "zone",
        "threshold",
        js.is_string(field("threshold", "metric")),
        *check_optional("threshold", threshold=js.is_number, level=js.is_string),
    )
    zones_valid = check_children(
        "camera",
        "zone",
        has_id("zone"),
        *check_optional(
            "zone",
            name=js.is_string,
            metrics=is_string_list,
            polygon=is_polygon,
            ghost_timeout_minutes=js.is_int,
        ),
        thresholds_valid,
        f"size(array_distinct({metrics})) = size({metrics})",
    )
    cameras_valid = check_children(
        "tenant",
        "camera",
        has_id("camera"),
        *check_optional(
            "camera", name=js.is_string, location=js.is_string, fps=js.is_int
        ),
        zones_valid,
    )
    return check_children(
        None,
        "tenant",
        has_id("tenant"),
        *check_optional("tenant", name=js.is_string),
        cameras_valid,
    )


def _child_field_expr(parent: str | None, level: str) -> str:
    return field(parent, LEVELS[level]) if parent else LEVELS[level]


def _child_array_expr(parent: str | None, level: str) -> str:
    return f"coalesce({js.items(_child_field_expr(parent, level))}, array())"


def entry_counts(parsed: DataFrame) -> DataFrame:
    """Return each document's status and, if it is valid, its entry count at each level."""
    counts, entries = [], None
    for level in LEVELS:
        entries = (
            f"flatten(transform({entries}, p -> {_child_array_expr('p', level)}))"
            if entries
            else _child_array_expr(None, level)
        )
        counts.append(
            f"IF(status = 'ok', bigint(size({entries})), NULL) AS {level}_entries"
        )
    return parsed.selectExpr("doc_id", "status", *counts)


def extract_tenants(parsed: DataFrame) -> DataFrame:
    """Return the latest entry for each tenant across the valid documents."""
    return _latest_entries(
        parsed, "tenant", name=cast_variant(field("tenant", "name"), "string")
    ).drop("created_at", "doc_id")


def extract_cameras(parsed: DataFrame, by_document: bool = False) -> DataFrame:
    """Return the latest entry for each camera across the valid documents, or per document if ``by_document``."""
    return _latest_entries(
        parsed,
        "camera",
        by_document,
        tenant_id="tenant_id",
        name=cast_variant(field("camera", "name"), "string"),
        location=cast_variant(field("camera", "location"), "string"),
        fps=cast_variant(field("camera", "fps"), "int", str(DEFAULT_FPS)),
    )


def extract_zones(parsed: DataFrame, by_document: bool = False) -> DataFrame:
    """Return the latest entry for each zone across the valid documents, or per document if ``by_document``.

    Each row includes the zone's ``thresholds`` array.
    """
    vertices = cast_variant(field("zone", "polygon"), "array<array<double>>")
    threshold_fields = ", ".join(
        f"{cast_variant(field('t', key), sql_type)} AS {key}"
        for key, sql_type in dict(
            metric="string", threshold="double", level="string"
        ).items()
    )
    return _latest_entries(
        parsed,
        "zone",
        by_document,
        tenant_id="tenant_id",
        camera_id="camera_id",
        name=cast_variant(field("zone", "name"), "string"),
        metrics=cast_variant(field("zone", "metrics"), "array<string>", "array()"),
        polygon=f"transform({vertices}, v -> struct(v[0] AS x, v[1] AS y))",
        ghost_timeout_minutes=cast_variant(
            field("zone", "ghost_timeout_minutes"),
            "int",
            str(DEFAULT_GHOST_TIMEOUT_MINUTES),
        ),
        thresholds=f"transform({_child_array_expr('zone', 'threshold')}, t -> struct({threshold_fields}))",
    )


def _latest_entries(
    parsed: DataFrame, target_level: str, by_document: bool = False, **columns: str
) -> DataFrame:
    """Return ``columns`` and ``doc_id`` from the latest entry for each id.

    ``created_at`` is the load time of the first document that contains the id.
    """
    df, parent, context_cols = (
        parsed.filter("status = 'ok'"),
        None,
        ["doc_id", "loaded_at"],
    )
    for level in LEVELS:
        df = df.selectExpr(
            *context_cols,
            f"posexplode({_child_array_expr(parent, level)}) AS ({level}_place, {level})",
        ).selectExpr("*", f"{cast_variant(field(level, 'id'), 'bigint')} AS {level}_id")
        parent, context_cols = level, [*context_cols, f"{level}_place", f"{level}_id"]
        if level == target_level:
            break
    struct_fields = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    position_cols = ", ".join(name for name in context_cols if name.endswith("_place"))
    return (
        df.groupBy(*to_columns(f"{target_level}_id AS id", *["doc_id"] * by_document))
        .agg(
            *to_columns(
                f"max_by(struct({struct_fields}, doc_id), struct(doc_id, {position_cols})) AS entry",
                "min_by(loaded_at, doc_id) AS created_at",
            )
        )
        .selectExpr("id", "entry.*", "created_at")
    )


def upsert_by_id(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``stored`` by ``id``, preserving the ``created_at`` of existing rows."""

    def merge_column(name: str) -> str:
        keep_old = "old IS NOT NULL" if name == "created_at" else "new IS NULL"
        return f"IF({keep_old}, old.{name}, new.{name}) AS {name}"

    return (
        stored.selectExpr("id", "struct(*) AS old")
        .join(updates.selectExpr("id", "struct(*) AS new"), "id", "full")
        .selectExpr(*map(merge_column, stored.columns))
    )


def replace_thresholds(stored: DataFrame, zones: DataFrame) -> DataFrame:
    """Replace all thresholds of the given ``zones`` (from :func:`extract_zones`); other zones keep theirs."""
    unchanged = stored.join(zones.selectExpr("id AS zone_id"), "zone_id", "left_anti")
    return unchanged.unionByName(
        zones.selectExpr("id AS zone_id", "inline(thresholds)", "doc_id"),
        allowMissingColumns=True,
    )


def build_version_history(
    stored: DataFrame, entries: DataFrame, *columns: str
) -> DataFrame:
    """Build an SCD Type 2 history of ``columns`` per id, with each version valid over ``[from_us, to_us)``.

    ``entries`` has one row per id and document. An entry takes effect at its load time, unless a later
    document has already been loaded for that id.
    """
    initial_versions = stored.selectExpr(
        "id", *columns, "bigint(NULL) AS doc_id", f"{clock.EARLIEST}L AS from_us"
    )
    version_window = over(["id"], ["from_us"])
    return (
        initial_versions.union(
            entries.selectExpr("id", *columns, "doc_id", "unix_micros(created_at)")
        )
        .selectExpr("*", f"max(doc_id) {version_window} AS latest_doc_id")
        .filter("doc_id <=> latest_doc_id")
        .selectExpr(
            "id",
            *columns,
            "from_us",
            f"lead(from_us, 1, {clock.LATEST}L) {version_window} AS to_us",
        )
    )


def classify_camera_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each camera after a merge as ``inserted``, ``updated`` or ``unchanged``."""
    compared_fields = "struct(tenant_id, name, location, fps)"
    return after.join(
        before.selectExpr("id", f"{compared_fields} AS old"), "id", "left"
    ).selectExpr(
        "id AS camera_id",
        "tenant_id",
        "name",
        "location",
        "fps",
        "created_at",
        f"CASE WHEN old IS NULL THEN 'inserted' WHEN old <=> {compared_fields} THEN 'unchanged' ELSE 'updated' END AS outcome",
    )
