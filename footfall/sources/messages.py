"""Parse and serialize the JSON messages of the detection (enter/exit) and frame capture queues.

A queue is a batch or streaming DataFrame with columns ``seq`` (queue offset) and ``value`` (raw message).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions import clock, once
from footfall.functions import strict_json as js
from footfall.functions.strict_json import cast_variant

DEFAULT_TENANT_ID = 1
REQUIRED_KEYS = ("camera_id", "zone_id", "track_id", "event", "ts")
ID_KEYS = ("tenant_id", "camera_id", "zone_id", "track_id")

# ISO 8601 timestamp with up to six fractional digits, followed by Z or a UTC offset.
ISO_TIME = r"^(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
BASE64 = r"^[A-Za-z0-9+/]*+={0,2}\z"
MAX_EPOCH_SECONDS = 10**10


def parse_detections(queue_df: DataFrame) -> DataFrame:
    """Parse detection messages into event columns, adding a rejection ``reason`` for invalid ones.

    Reasons, in order of precedence: ``malformed``, ``missing_key``, ``bad_value``, ``bad_ts``. A key with a
    null value counts as present, unknown keys are ignored, and any string is accepted as the event type.
    """
    type_checks = {
        **dict.fromkeys(ID_KEYS, js.is_long),
        "event": js.is_string,
        "dwell": js.is_number,
    }
    has_valid_types = " AND ".join(
        f"({js.is_missing_or_null(key)} OR {check(key)})"
        for key, check in type_checks.items()
    )
    reason = f"""CASE WHEN is_malformed THEN 'malformed'
        WHEN {" OR ".join(f"{key} IS NULL" for key in REQUIRED_KEYS)} THEN 'missing_key'
        WHEN NOT ({has_valid_types}) THEN 'bad_value'
        WHEN instant IS NULL THEN 'bad_ts' END"""
    return (
        js.parse_json_fields(
            queue_df, "value", **{key: key for key in (*type_checks, "ts")}
        )
        .selectExpr("*", f"{cast_variant('ts', 'string')} AS ts_text")
        .selectExpr("*", f"{_parse_iso_timestamp_sql('ts_text')} AS instant")
        .selectExpr(
            *queue_df.columns,
            once(
                reason=reason,
                tenant_id=cast_variant("tenant_id", "bigint", str(DEFAULT_TENANT_ID)),
                camera_id=cast_variant("camera_id", "bigint"),
                zone_id=cast_variant("zone_id", "bigint"),
                track_id=cast_variant("track_id", "bigint"),
                event=cast_variant("event", "string"),
                ts="instant",
                dwell_seconds=cast_variant("dwell", "double"),
            ),
        )
    )


def _parse_iso_timestamp_sql(column: str) -> str:
    # Apply the UTC offset manually because Spark's parser only supports offsets up to 18 hours.
    is_utc = f"endswith({column}, 'Z')"
    local_ts = f"try_cast(IF({is_utc}, {column}, concat(left({column}, length({column}) - 6), 'Z')) AS timestamp)"
    minutes = f"(int(substr({column}, -5, 2)) * 60 + int(substr({column}, -2)))"
    offset = f"CASE WHEN {is_utc} THEN 0 WHEN substr({column}, -6, 1) = '-' THEN -{minutes} ELSE {minutes} END"
    utc_ts = f"timestamp_micros(unix_micros({local_ts}) - {offset} * {clock.MINUTE}L)"
    return f"IF({column} RLIKE r'{ISO_TIME}', {utc_ts}, NULL)"


def format_detections(events_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Serialize events to a JSON ``value`` that :func:`parse_detections` accepts, omitting ``dwell`` when null."""
    fields = f"{', '.join(ID_KEYS)}, event, {clock.iso_utc('ts')} AS ts"
    json_options = "map('ignoreNullFields', 'false')"
    return events_df.selectExpr(
        f"""IF(dwell_seconds IS NULL, to_json(struct({fields}), {json_options}),
            to_json(struct({fields}, dwell_seconds AS dwell), {json_options})) AS value""",
        *extra_columns,
    )


def parse_frames(queue_df: DataFrame, cameras_df: DataFrame | None = None) -> DataFrame:
    """Parse frame messages into a ``status`` and, for ``ok`` rows, the camera ID, timestamp and decoded image.

    Error statuses, in order of precedence: ``malformed``, ``bad_field``, ``unknown_camera`` (only if
    ``cameras_df`` is given) and ``bad_image``. Only rejected messages keep their raw ``value``.
    """
    epoch_seconds = cast_variant("ts", "double")
    has_valid_fields = (
        f"{js.is_long('camera')} AND {js.is_string('picture')} AND {js.is_number('ts')}"
        f" AND {epoch_seconds} >= 0 AND {epoch_seconds} <= {MAX_EPOCH_SECONDS}D"
    )
    encoded = cast_variant("picture", "string")
    parsed_df = js.parse_json_fields(
        queue_df, "value", camera="camera_id", ts="ts", picture="frame_b64"
    ).selectExpr(
        "seq",
        "value",
        once(
            fault=f"CASE WHEN is_malformed THEN 'malformed' WHEN NOT ({has_valid_fields}) THEN 'bad_field' END",
            camera_id=cast_variant("camera", "bigint"),
            frame_ts=f"timestamp_micros(bigint({cast_variant('ts', 'decimal(17, 6)')} * {clock.SECOND}))",
            image=f"IF(octet_length({encoded}) % 4 = 0 AND {encoded} RLIKE r'{BASE64}', unbase64({encoded}), NULL)",
        ),
    )
    if cameras_df is None:
        parsed_df = parsed_df.selectExpr("*", "true AS is_known")
    else:
        parsed_df = parsed_df.join(
            cameras_df.selectExpr("id AS camera_id", "true AS is_known"),
            "camera_id",
            "left",
        )
    is_jpeg = "startswith(image, X'FFD8') AND endswith(image, X'FFD9')"
    status = f"""CASE WHEN fault IS NOT NULL THEN fault WHEN is_known IS NULL THEN 'unknown_camera'
        WHEN {is_jpeg} THEN 'ok' ELSE 'bad_image' END"""
    decoded_columns = dict(
        camera_id="camera_id",
        frame_ts="frame_ts",
        image="image",
        image_bytes="bigint(length(image))",
        image_sha256="sha2(image, 256)",
    )
    return parsed_df.selectExpr("*", f"{status} AS status").selectExpr(
        "seq",
        "status",
        *(
            f"IF(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in decoded_columns.items()
        ),
        "IF(status = 'ok', NULL, value) AS value",
    )
