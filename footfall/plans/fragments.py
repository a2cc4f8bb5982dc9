"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

from datetime import datetime

from footfall.functions.clock import HOUR, LOCAL_OFFSET, to_micros


def at(timestamp: datetime) -> str:
    return f"make_timestamptz({to_micros(timestamp)})"


def floor_to(ts: str, interval_us: int) -> str:
    return f"make_timestamptz(epoch_us({ts}) // {interval_us} * {interval_us})"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def local(ts: str) -> str:
    return f"make_timestamp(epoch_us({ts}) + {LOCAL_OFFSET})"


def week_start(ts: str) -> str:
    return f"date_trunc('week', {local(ts)})::DATE"


def zone_hours(first_hour: datetime, last_hour: datetime) -> str:
    """Build SQL for one row per zone and hour in an inclusive range. ``h`` is the hour start in epoch microseconds."""
    return f"SELECT id AS zone_id, unnest(generate_series({to_micros(first_hour)}, {to_micros(last_hour)}, {HOUR})) AS h FROM zones"


def points_in_zones(points: str, zones: str = "zones") -> str:
    """Build SQL joining distinct rows of ``points`` to the ``zone_id`` of each polygon that strictly contains them."""
    cross_product = (
        "((e.b.x - e.a.x) * (p.cy - e.a.y) - (e.b.y - e.a.y) * (p.cx - e.a.x))"
    )
    return f"""
SELECT p.*, e.zone_id
FROM ({points}) p JOIN ({ring_edges(zones)}) e USING (camera_id)
GROUP BY ALL
HAVING count(*) FILTER ((e.a.y <= p.cy AND e.b.y > p.cy AND {cross_product} > 0)
                     OR (e.b.y <= p.cy AND e.a.y > p.cy AND {cross_product} < 0)) % 2 = 1
   AND NOT bool_or({cross_product} = 0 AND p.cx BETWEEN least(e.a.x, e.b.x) AND greatest(e.a.x, e.b.x)
                               AND p.cy BETWEEN least(e.a.y, e.b.y) AND greatest(e.a.y, e.b.y))"""


def ring_edges(zones: str = "zones") -> str:
    """Build SQL for polygon edges (edge ``i`` of ``n``, from ``a`` to ``b``), skipping polygons containing nulls."""
    return f"""
SELECT id AS zone_id, camera_id, i, len(polygon) AS n, polygon[i] AS a, polygon[i % len(polygon) + 1] AS b
FROM (SELECT *, unnest(generate_series(1, len(polygon))) AS i FROM {zones} WHERE {HAS_COMPLETE_VERTICES})"""


HAS_COMPLETE_VERTICES = (
    "len(list_filter(polygon, lambda v: v.x IS NULL OR v.y IS NULL)) = 0"
)
SIGN = "CASE WHEN event = 'enter' THEN 1 ELSE -1 END"

ZONE_METADATA = """
SELECT z.id AS zone_id, z.name AS zone_name, c.id AS camera_id, c.name AS camera_name, c.tenant_id, c.location
FROM zones z JOIN cameras c ON c.id = z.camera_id"""

HOURLY_WITH_METADATA = (
    f"SELECT * FROM hourly_metrics JOIN ({ZONE_METADATA}) USING (zone_id)"
)

VISITS = """
SELECT id AS enter_id, zone_id, track_id, ts AS enter_ts, lead(ts) OVER w AS exit_ts
FROM zone_events
WHERE event IN ('enter', 'exit') AND zone_id IS NOT NULL AND track_id IS NOT NULL
WINDOW w AS (PARTITION BY zone_id, track_id ORDER BY ts, id)
QUALIFY event = 'enter' AND lead(event) OVER w = 'exit'"""

ENTERS = """
SELECT id, zone_id, track_id, ts, epoch_us(ts) AS us,
       epoch_us(lead(ts) OVER (PARTITION BY zone_id, track_id ORDER BY ts, id)) AS next_us
FROM zone_events QUALIFY event = 'enter'"""

FRAMES = "SELECT camera_id, frame_ts FROM frames UNION SELECT camera_id, frame_ts FROM tracks"

BOXES = """
SELECT DISTINCT camera_id, frame_ts, box_no, x1, y1, x2, y2, (x1 + x2) / 2 AS cx, (y1 + y2) / 2 AS cy FROM tracks"""

SIGHTINGS = """
SELECT camera_id, frame_ts, track_id, (x1 + x2) / 2 AS cx, (y1 + y2) / 2 AS cy
FROM tracks WHERE track_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY camera_id, frame_ts, track_id ORDER BY box_no DESC) = 1"""
