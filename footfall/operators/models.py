"""Forecasting and clustering models fitted on historical data. All are deterministic across runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import clock, to_columns
from footfall.operators.hourly import hour_number
from footfall.operators.ordered import over
from footfall.operators.visits import STAY_SECONDS
from footfall.session import materialize

HOURS_PER_WEEK = 168
LOG_SECONDS_STEP = 0.02
PROFILES_PER_PARTITION = 100_000


def occupancy_forecast(hourly: DataFrame, start: datetime) -> DataFrame:
    """Forecast each zone's hourly occupancy for the week from ``start``, using the hours before it.

    Lost events permanently shift a zone's level, so each day is measured relative to its own minimum. The
    forecast is the latest daily minimum, plus the median excess at that hour of the day scaled by a weekday
    factor relative to the median day; spikes are capped at twice the median. The output also includes the
    actual value, if any, and a seasonal naive baseline: the same hour a week earlier.
    """
    first_hour = clock.to_micros(start) // clock.HOUR
    series = hourly.selectExpr(
        "zone_id", f"{hour_number('hour_utc')} - {first_hour} AS ahead", "avg_occupancy"
    )
    observed = (
        series.filter(f"ahead >= {-HOURS_PER_WEEK} AND ahead < {HOURS_PER_WEEK}")
        .groupBy(*to_columns("zone_id", f"int(pmod(ahead, {HOURS_PER_WEEK})) AS slot"))
        .agg(
            *to_columns(
                "max(IF(ahead >= 0, avg_occupancy, NULL)) AS actual",
                "max(IF(ahead < 0, avg_occupancy, NULL)) AS earlier",
            )
        )
    )
    return (
        _zone_seasonality(series.filter("ahead < 0"))
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot")
        .selectExpr(
            "zone_id",
            "slot",
            "day_floor + coalesce(rises[slot % 24], 0) * coalesce(scales[int(slot div 24)], 1) AS predicted_occupancy",
        )
        .join(observed, ["zone_id", "slot"], "left")
        .selectExpr(
            "zone_id",
            f"timestamp_micros(({first_hour}L + slot) * {clock.HOUR}L) AS hour_utc",
            "predicted_occupancy",
            "actual AS actual_occupancy",
            "coalesce(earlier, 0D) AS baseline_occupancy",
        )
    )


def _zone_seasonality(history: DataFrame) -> DataFrame:
    """Compute each zone's latest daily minimum ``day_floor``, median hourly ``rises`` above it and weekday ``scales``."""
    day = clock.floor_div("ahead", 24)
    hour = "int(pmod(ahead, 24))"
    excess = "avg_occupancy - day_floor"
    # Round to whole millionths so the floating-point sums do not depend on row order.
    capped_excess = f"rint(least({excess}, 2 * usual) * 1e6D)"
    median_excess = "rint(usual * 1e6D)"
    weekday_factors = ", ".join(
        f"try_divide(sum(IF(weekday = {d}, {capped_excess}, 0)), sum(IF(weekday = {d}, {median_excess}, 0)))"
        for d in range(7)
    )
    # A zone has one row per hour, so its history is small and all steps can share one shuffle.
    return (
        history.repartition("zone_id")
        .selectExpr(
            "*",
            f"min(avg_occupancy) {over(['zone_id', day])} AS day_floor",
            f"pmod({day}, 7) AS weekday",
        )
        .selectExpr("*", f"median({excess}) {over(['zone_id', hour])} AS usual")
        .groupBy("zone_id")
        .agg(
            *to_columns(
                "max_by(day_floor, ahead) AS day_floor",
                f"map_from_entries(collect_set(struct({hour}, usual))) AS rises",
                f"array({weekday_factors}) AS scales",
            )
        )
    )


def cluster_zone_profiles(hourly: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster the zones that have entries by their entry distribution over local hours of the day, using k-means.

    A cluster's id is its lowest zone id; ``distance`` is the Euclidean distance from a zone's profile to its centroid.
    """
    entries_by_hour = ", ".join(
        f"sum(IF(local_hour = {hour}, total_entries, 0))" for hour in range(24)
    )
    profiles = materialize(
        hourly.selectExpr(
            "zone_id", "total_entries", f"{clock.local_hour('hour_utc')} AS local_hour"
        )
        .groupBy("zone_id")
        .agg(
            *to_columns(
                "sum(total_entries) AS entries", f"array({entries_by_hour}) AS counts"
            )
        )
        .filter("entries > 0")
        .selectExpr(
            "zone_id",
            "entries",
            "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "transform(counts, n -> n / entries) AS profile",
        )
    )
    zone_count, profiles_differ = profiles.selectExpr(
        "count(*)", "min(profile) != max(profile)"
    ).first()
    if not profiles_differ or num_clusters < 2:
        clustered = profiles.selectExpr("*", "0 AS prediction")
    else:
        # A seed is only reproducible with fixed partitioning and row order, so derive both from the data alone.
        vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
        repartitioned = vectors.repartition(
            1 + zone_count // PROFILES_PER_PARTITION, "zone_id"
        )
        kmeans = KMeans(k=num_clusters, seed=1, maxIter=100, tol=1e-6)
        clustered = kmeans.fit(repartitioned.sortWithinPartitions("zone_id")).transform(
            vectors
        )
    mean_profile = ", ".join(f"avg(profile[{hour}])" for hour in range(24))
    centroids = clustered.groupBy("prediction").agg(
        *to_columns("min(zone_id) AS cluster_id", f"array({mean_profile}) AS mean")
    )
    squared_diffs = "zip_with(profile, mean, (p, m) -> (p - m) * (p - m))"
    distance = f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance"
    return clustered.join(centroids, "prediction").selectExpr(
        "zone_id", "entries", "peak_hour", "cluster_id", distance
    )


def predict_stay_lengths(visits: DataFrame, start: datetime) -> DataFrame:
    """Return the predicted and actual duration of each visit from ``start`` on, training on visits that ended earlier.

    ``visits`` must include the enter's ``camera_id``. The prediction is the zone's log-scale median, shrunk towards
    the camera's, which is in turn shrunk towards the global median. Each prior has the weight of one visit, so new and
    rarely visited zones get a sensible value. Durations are binned to keep the exact median's aggregation state small.
    """
    visits = materialize(visits.selectExpr("*", f"{STAY_SECONDS} AS actual_seconds"))
    medians = materialize(
        visits.filter(f"exit_ts < {clock.timestamp_literal(start)}")
        .selectExpr(
            "zone_id",
            "camera_id",
            f"int(rint(log1p(actual_seconds) / {LOG_SECONDS_STEP}D)) AS bin",
        )
        .groupingSets([["zone_id"], ["camera_id"], []], "zone_id", "camera_id")
        .agg(
            *to_columns(
                f"median(bin) * {LOG_SECONDS_STEP}D AS typical",
                "count(*) AS seen",
                "grouping_id() AS grain",
            )
        )
    )
    (global_median,) = (
        medians.filter("grain = 3").selectExpr("coalesce(max(typical), 0)").first()
    )
    estimate = f"{global_median!r}D"
    holdout = visits.filter(f"enter_ts >= {clock.timestamp_literal(start)}")
    for grain in ("camera", "zone"):
        grain_medians = medians.selectExpr(
            f"{grain}_id", f"struct(typical, seen) AS {grain}"
        )
        holdout = holdout.join(grain_medians, f"{grain}_id", "left")
        estimate = f"(coalesce({grain}.typical * {grain}.seen, 0) + {estimate}) / (coalesce({grain}.seen, 0) + 1)"
    return holdout.selectExpr(
        "enter_id",
        "zone_id",
        "actual_seconds",
        f"expm1({estimate}) AS predicted_seconds",
    )
