"""Estimation, forecasting and clustering queries, validated against error bounds instead of reference SQL."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import estimates, models, roles
from footfall.operators.visits import complete_visits, debounce
from footfall.plans.defaults import FORECAST_START, PREDICTION_START
from footfall.sources.tables import HOURLY_METRICS, ZONE_EVENTS, ZONES, read_exports


def dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail dwell time per zone and overall, since means hide long waits."""
    return estimates.dwell_quantiles(ZONE_EVENTS.read_export(spark, data_dir))


def distinct_tracks_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall distinct track counts per tenant, alongside raw entry counts."""
    return estimates.estimate_distinct_tracks(ZONE_EVENTS.read_export(spark, data_dir))


def ghost_timeout_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a ghost timeout per zone from observed visit durations and count visits the current one truncates."""
    events, zones = read_exports(spark, data_dir, ZONE_EVENTS, ZONES)
    return estimates.suggest_ghost_timeouts(complete_visits(events), zones)


def occupancy_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast next week's hourly occupancy per zone for staff planning."""
    return models.occupancy_forecast(HOURLY_METRICS.read_export(spark, data_dir), start)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by daily traffic profile, such as breakfast, lunch or late-night peaks."""
    return models.cluster_zone_profiles(HOURLY_METRICS.read_export(spark, data_dir))


def stay_length_model(
    spark: SparkSession, data_dir: str, start: datetime = PREDICTION_START
) -> DataFrame:
    """Predict each visit's duration at entry time and return it with the actual duration."""
    return models.predict_stay_lengths(
        complete_visits(ZONE_EVENTS.read_export(spark, data_dir), "camera_id"), start
    )


def staff_customer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's tracks as staff or customers and count the entries that represent customer demand."""
    events, zones = read_exports(spark, data_dir, ZONE_EVENTS, ZONES)
    return roles.classify_roles(debounce(complete_visits(events)), zones)


def customer_hourly_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly entries per zone, split into staff entries and customer demand."""
    events, zones = read_exports(spark, data_dir, ZONE_EVENTS, ZONES)
    return roles.entries_by_role(events, staff_customer_split(spark, data_dir), zones)
