"""Trend analysis over the hourly metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import WEEK
from footfall.operators import trends
from footfall.operators.sites import zone_metadata
from footfall.plans import fragments as sql
from footfall.sources.tables import CAMERAS, HOURLY_METRICS, ZONES, read_exports

_SLOT_COLUMNS_SQL = f"isodow({sql.local('hour_utc')})::INT AS weekday, hour({sql.local('hour_utc')})::INT AS local_hour"


def _read_hourly_metrics_and_locations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    hourly_df, zones_df, cameras_df = read_exports(
        spark, data_dir, HOURLY_METRICS, ZONES, CAMERAS
    )
    return hourly_df, zone_metadata(zones_df, cameras_df)


def peak_moments(
    spark: SparkSession, data_dir: str, time_zone: str | None = None
) -> DataFrame:
    """Return the top five zone-hours by peak occupancy for each site and week."""
    return trends.peak_moments(
        *_read_hourly_metrics_and_locations(spark, data_dir), tz=time_zone
    )


PEAK_MOMENTS_SQL = f"""
SELECT tenant_id, location, {sql.week_start("hour_utc")} AS week_start,
       row_number() OVER (PARTITION BY tenant_id, location, week_start
                          ORDER BY max_occupancy DESC, hour_utc, zone_id)::INT AS position,
       zone_id, zone_name, hour_utc, max_occupancy
FROM ({sql.HOURLY_WITH_METADATA}) QUALIFY position <= 5"""


def busiest_slots(
    spark: SparkSession, data_dir: str, time_zone: str | None = None
) -> DataFrame:
    """Return each site's top five (day of week, hour) slots by mean occupancy."""
    return trends.busiest_slots(
        *_read_hourly_metrics_and_locations(spark, data_dir), tz=time_zone
    )


BUSIEST_SLOTS_SQL = f"""
SELECT tenant_id, location,
       row_number() OVER (PARTITION BY tenant_id, location
                          ORDER BY mean_occupancy DESC, weekday, local_hour)::INT AS position,
       weekday, local_hour, mean_occupancy, zone_hours
FROM (SELECT tenant_id, location, {_SLOT_COLUMNS_SQL}, avg(avg_occupancy) AS mean_occupancy, count(*) AS zone_hours
      FROM ({sql.HOURLY_WITH_METADATA}) GROUP BY ALL)
QUALIFY position <= 5"""


def quiet_slots(
    spark: SparkSession, data_dir: str, time_zone: str | None = None
) -> DataFrame:
    """Return each zone's five lowest-occupancy open hours from Monday to Friday, as candidates for promotions."""
    return trends.quiet_slots(
        *read_exports(spark, data_dir, HOURLY_METRICS, ZONES), tz=time_zone
    )


QUIET_SLOTS_SQL = f"""
SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY mean_occupancy, weekday, local_hour)::INT AS position,
       weekday, local_hour, mean_occupancy, entries
FROM (SELECT zone_id, {_SLOT_COLUMNS_SQL}, avg(avg_occupancy) AS mean_occupancy, sum(total_entries)::BIGINT AS entries
      FROM hourly_metrics WHERE zone_id IN (SELECT id FROM zones) GROUP BY ALL)
WHERE weekday <= 5 AND entries > 0 QUALIFY position <= 5"""


def zone_stay_profile(
    spark: SparkSession, data_dir: str, time_zone: str | None = None
) -> DataFrame:
    """Return each zone's weekly dwell time and entries per person-hour, to tell transit zones from dwell zones."""
    return trends.stay_profile(
        *_read_hourly_metrics_and_locations(spark, data_dir), tz=time_zone
    )


ZONE_STAY_PROFILE_SQL = f"""
SELECT zone_id, {sql.week_start("hour_utc")} AS week_start, zone_name, camera_name,
       sum(total_entries)::BIGINT AS entries, sum(avg_occupancy) AS person_hours,
       sum(avg_dwell_seconds * total_entries) / nullif(sum(total_entries), 0) / 60 AS stay_minutes,
       CASE WHEN sum(avg_occupancy) > 0 THEN sum(total_entries) / sum(avg_occupancy) END AS entries_per_person_hour
FROM ({sql.HOURLY_WITH_METADATA}) GROUP BY ALL"""


def daily_rollup_levels(
    spark: SparkSession, data_dir: str, time_zone: str | None = None
) -> DataFrame:
    """Roll up daily totals by camera, site and tenant for chain-wide dashboards."""
    return trends.daily_rollup(
        *_read_hourly_metrics_and_locations(spark, data_dir), tz=time_zone
    )


DAILY_ROLLUP_LEVELS_SQL = " UNION ALL ".join(
    f"""
SELECT '{grain}' AS grain, {sql.local("hour_utc")}::DATE AS local_date, {columns}, count(*) AS zone_hours,
       sum(total_entries)::BIGINT AS entries, sum(avg_occupancy) AS person_hours,
       max(max_occupancy) AS peak_zone_occupancy
FROM ({sql.HOURLY_WITH_METADATA}) GROUP BY ALL"""
    for grain, columns in (
        ("camera", "tenant_id, location, camera_id"),
        ("site", "tenant_id, location, NULL"),
        ("tenant", "tenant_id, NULL, NULL"),
    )
)


def week_over_week_change(
    spark: SparkSession, data_dir: str, time_zone: str | None = None
) -> DataFrame:
    """Return each zone's week-over-week change, comparing only the hours present in both weeks."""
    return trends.week_over_week(
        HOURLY_METRICS.read_export(spark, data_dir), tz=time_zone
    )


WEEK_OVER_WEEK_CHANGE_SQL = f"""
SELECT *, (entries - previous_entries) / nullif(previous_entries, 0) AS entries_change
FROM (SELECT a.zone_id, {sql.week_start("a.hour_utc")} AS week_start, count(*) AS hours,
             sum(a.total_entries)::BIGINT AS entries, sum(b.total_entries)::BIGINT AS previous_entries,
             avg(a.avg_occupancy) AS mean_occupancy, avg(b.avg_occupancy) AS previous_mean_occupancy
      FROM hourly_metrics a
      JOIN hourly_metrics b ON a.zone_id = b.zone_id AND epoch_us(a.hour_utc) = epoch_us(b.hour_utc) + {WEEK}
      GROUP BY ALL)"""


def hourly_anomalies(
    spark: SparkSession, data_dir: str, time_zone: str | None = None
) -> DataFrame:
    """Return hours whose entry count is an outlier for that zone and hour of day."""
    return trends.detect_anomalies(
        HOURLY_METRICS.read_export(spark, data_dir), tz=time_zone
    )


HOURLY_ANOMALIES_SQL = f"""
SELECT zone_id, hour_utc, total_entries, usual_entries,
       greatest(median(abs(total_entries - usual_entries)) OVER (PARTITION BY zone_id, local_hour), 1) AS spread,
       (total_entries - usual_entries) / spread AS score
FROM (SELECT *, median(total_entries::DOUBLE) OVER w AS usual_entries
      FROM (SELECT *, {_SLOT_COLUMNS_SQL} FROM hourly_metrics)
      WINDOW w AS (PARTITION BY zone_id, local_hour) QUALIFY count(*) OVER w >= 7)
QUALIFY abs(score) > 5"""
