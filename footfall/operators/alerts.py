"""Threshold alerts: periodic occupancy and dwell checks that fire once and re-arm when the value returns to normal.

Checks are aligned to multiples of a period and are run-length encoded: a *reading*
(``zone_id, metric, us, checks, value``) represents consecutive checks with the same value. A zone that is
empty, or has no recent exits, has no value, and its alert state is unchanged.

Events are pre-aggregated per check before any window partitioned by zone, so even the busiest zone's
partition is bounded by the number of checks in the time range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.operators import live
from footfall.operators.config import build_version_history
from footfall.operators.ordered import ROWS_THROUGH_CURRENT, over
from footfall.operators.visits import TRACK_KEY, presence_changes

CHECK_PERIOD = timedelta(seconds=30)
# Alert checks use the same timeout for all zones, whereas the dashboard uses per-zone timeouts.
ALERT_TIMEOUT = timedelta(minutes=20)

RULE_KEY = ("zone_id", "metric")
_IS_VALID_RULE = "metric IN ('occupancy', 'dwell') AND threshold IS NOT NULL"
_TRAILING_WINDOW = over(
    ["zone_id"],
    ["us"],
    f"RANGE BETWEEN {clock.to_micros(live.DWELL_WINDOW) - 1} PRECEDING AND CURRENT ROW",
)


def alert_rules(thresholds: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Return the valid thresholds joined with their zone and camera names."""
    return _with_zone_and_camera_names(_valid_thresholds(thresholds), zone_lookup)


def _valid_thresholds(thresholds: DataFrame) -> DataFrame:
    return thresholds.filter(_IS_VALID_RULE).selectExpr(*RULE_KEY, "threshold", "level")


def _with_zone_and_camera_names(df: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    return df.join(
        zone_lookup.selectExpr("zone_id", "zone_name", "camera_name"), "zone_id"
    )


def current_breaches(events: DataFrame, rules: DataFrame, now: datetime) -> DataFrame:
    """Run a single stateless check and return the rules whose current ``value`` exceeds their threshold."""
    occupancy = live.occupancy(events, ALERT_TIMEOUT, now)
    metrics = occupancy.selectExpr(
        "zone_id", "'occupancy' AS metric", "double(occupancy) AS value"
    ).union(
        live.trailing_dwell(events, now).selectExpr(
            "zone_id", "'dwell'", "avg_dwell_seconds"
        )
    )
    breaches = metrics.join(rules, list(RULE_KEY)).filter("value > threshold")
    return breaches.selectExpr("*", f"{clock.timestamp_literal(now)} AS check_ts")


def readings(
    events: DataFrame,
    thresholds: DataFrame,
    until: datetime,
    period: timedelta = CHECK_PERIOD,
    since: datetime | None = None,
) -> DataFrame:
    """Compute the monitored metrics at each check from ``since`` through ``until``, using events up to that check."""
    check_times = _check_times(since, until, period)
    occupancy = _occupancy_readings(
        _filter_monitored_zones(events, thresholds, "occupancy"), check_times
    )
    return occupancy.union(
        _dwell_readings(
            _filter_monitored_zones(events, thresholds, "dwell"), check_times
        )
    )


def point_in_time_readings(
    events: DataFrame, thresholds: DataFrame, check_times: range
) -> DataFrame:
    """Compute the monitored metrics at ``check_times`` (in microseconds), accounting for late-arriving events.

    Events have ``id, zone_id, track_id, us, is_enter``, ``dwell_seconds`` for exits, and ``seen_us``, the time they
    become visible to checks. Each track is first reduced to its latest event per check with new arrivals. Rules are
    joined only after aggregating per check, since joining by zone would put all events of a hot zone in one task.
    """

    def ceil_to_check(us: str) -> str:
        return f"least(greatest({clock.ceil_to(us, check_times.step)}, {check_times.start}L), {check_times.stop}L)"

    visible = events.selectExpr("*", f"{ceil_to_check('seen_us')} AS from_us").filter(
        f"from_us < {check_times.stop}L"
    )
    deltas = (
        visible.groupBy(*TRACK_KEY, "from_us")
        .agg(*to_columns("max(struct(us, id, is_enter)) AS newest"))
        .selectExpr(
            "zone_id",
            "from_us",
            f"max(newest) {over(TRACK_KEY, ['from_us'], ROWS_THROUGH_CURRENT)} AS last",
            f"lead(from_us) {over(TRACK_KEY, ['from_us'])} AS next_us",
        )
        .selectExpr(
            "*",
            f"least(next_us, {ceil_to_check(f'last.us + {clock.to_micros(ALERT_TIMEOUT)}L')}) AS to_us",
        )
        .filter("last.is_enter AND from_us < to_us")
        .selectExpr("zone_id", "stack(2, from_us, 1L, to_us, -1L) AS (us, net)")
    )
    to_us = ceil_to_check(f"us + {clock.to_micros(live.DWELL_WINDOW)}L")
    exits = (
        visible.filter("dwell_seconds IS NOT NULL")
        .groupBy(
            *to_columns(
                "zone_id",
                "from_us",
                f"{to_us} AS to_us",
                f"from_us > {ceil_to_check('us')} AS is_late",
            )
        )
        .agg(
            *to_columns(
                "max(us) AS us", "count(*) AS exits", "sum(dwell_seconds) AS total"
            )
        )
        .filter("from_us < to_us")
    )
    occupancy = _filter_monitored_zones(
        _occupancy_from_changes(deltas, check_times), thresholds, "occupancy"
    )
    return occupancy.union(
        _point_in_time_dwell(
            _filter_monitored_zones(exits, thresholds, "dwell"), check_times
        )
    )


def _filter_monitored_zones(
    df: DataFrame, thresholds: DataFrame, metric: str
) -> DataFrame:
    return df.join(
        _valid_thresholds(thresholds).filter(f"metric = '{metric}'"),
        "zone_id",
        "left_semi",
    )


def _check_times(since: datetime | None, until: datetime, period: timedelta) -> range:
    """Return the check times in microseconds, as a range whose ``stop`` is the first check after ``until``."""
    period_us = clock.to_micros(period)
    if period_us <= 0:
        raise ValueError("The check period must be positive")
    start_us = clock.to_micros(since or clock.MIN_TIMESTAMP)
    return range(
        -(-start_us // period_us) * period_us,
        (clock.to_micros(until) // period_us + 1) * period_us,
        period_us,
    )


def _occupancy_readings(events: DataFrame, check_times: range) -> DataFrame:
    visible = events.filter(f"ts < timestamp_micros({check_times.stop}L)")
    return _occupancy_from_changes(
        presence_changes(
            visible, ALERT_TIMEOUT, timedelta(microseconds=check_times.step)
        ),
        check_times,
    )


def _occupancy_from_changes(deltas: DataFrame, check_times: range) -> DataFrame:
    occupancy = (
        deltas.groupBy(
            *to_columns("zone_id", f"greatest(us, {check_times.start}L) AS us")
        )
        .agg(*to_columns("sum(net) AS net"))
        .filter("net != 0")
        .selectExpr(
            "*",
            f"nullif(double(sum(net) {over(['zone_id'], ['us'], ROWS_THROUGH_CURRENT)}), 0) AS value",
        )
    )
    return _with_check_counts(occupancy, "occupancy", check_times)


def _dwell_readings(events: DataFrame, check_times: range) -> DataFrame:
    """Compute the trailing mean dwell at the checks where it can change: when exits enter or leave the window."""
    visible = events.filter(f"ts < timestamp_micros({check_times.stop}L)")
    check_rows = ", ".join(
        f"greatest({bound}, {check_times.start}L), 0L, 0D, true"
        for bound in ("from_us", "to_us")
    )
    mean_dwell = (
        live.exit_groups(visible, timedelta(microseconds=check_times.step))
        .selectExpr(
            "zone_id",
            f"stack(3, us, exits, dwell_total, false, {check_rows}) AS (us, exits, total, is_check)",
        )
        .repartition("zone_id")
        .groupBy("zone_id", "us")
        .agg(
            *to_columns(
                "sum(exits) AS exits",
                "sum(total) AS total",
                "bool_or(is_check) AS is_check",
            )
        )
        .selectExpr(
            "*",
            f"try_divide(sum(total) {_TRAILING_WINDOW}, sum(exits) {_TRAILING_WINDOW}) AS value",
        )
        .filter("is_check")
    )
    return _with_check_counts(mean_dwell, "dwell", check_times)


def _point_in_time_dwell(exit_groups: DataFrame, check_times: range) -> DataFrame:
    """Like :func:`_dwell_readings`, but explode each ``is_late`` group into one row per check that includes it."""
    check_rows = f"explode(IF(is_late, sequence(from_us, to_us, {check_times.step}L), array(NULL, from_us, to_us))) AS check_us"
    conditions = dict(timely="check_us IS NULL", late="is_late AND check_us < to_us")
    measures = ("total", "exits")
    sum_exprs = (
        f"sum(IF({cond}, {name}, 0)) AS {prefix}_{name}"
        for prefix, cond in conditions.items()
        for name in measures
    )
    total_expr, exits_expr = (
        f"sum(timely_{name}) {_TRAILING_WINDOW} + late_{name}" for name in measures
    )
    mean_dwell = (
        exit_groups.selectExpr("*", check_rows)
        .repartition("zone_id")
        .groupBy(*to_columns("zone_id", "coalesce(check_us, us) AS us"))
        .agg(*to_columns(*sum_exprs, "bool_or(check_us IS NOT NULL) AS is_check"))
        .selectExpr("*", f"try_divide({total_expr}, {exits_expr}) AS value")
        .filter("is_check")
    )
    return _with_check_counts(mean_dwell, "dwell", check_times)


def _with_check_counts(df: DataFrame, metric: str, check_times: range) -> DataFrame:
    run_length = f"(lead(us, 1, {check_times.stop}L) {over(['zone_id'], ['us'])} - us) div {check_times.step}L"
    return (
        df.filter(f"us < {check_times.stop}L")
        .selectExpr(
            "zone_id", f"'{metric}' AS metric", "us", f"{run_length} AS checks", "value"
        )
        .filter("value IS NOT NULL")
    )


def state_changes(
    metric_readings: DataFrame, thresholds: DataFrame, zone_lookup: DataFrame
) -> DataFrame:
    """Build the alert log: one row per ``triggered`` or ``resolved`` transition, for existing zones and cameras."""
    changes = _with_breach_flags(
        metric_readings.join(_valid_thresholds(thresholds), list(RULE_KEY))
    ).filter("above != was_above")
    return _with_zone_and_camera_names(to_log_entries(changes), zone_lookup)


def to_log_entries(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert readings that change their rule's state into alert log entries."""
    state_expr = "IF(value > threshold, 'triggered', 'resolved') AS state"
    return changes.selectExpr(
        *RULE_KEY,
        "timestamp_micros(us) AS check_ts",
        state_expr,
        "value",
        "threshold",
        "level",
        *extra_columns,
    )


def join_effective_rules(
    metric_readings: DataFrame, rules: DataFrame, period: timedelta
) -> DataFrame:
    """Join each reading to the rules in effect at any of its checks, setting ``us`` to the first such check.

    A rule is in effect from ``rule_from_us`` (inclusive) to ``rule_to_us`` (exclusive).
    """
    period_us = clock.to_micros(period)
    first_check = f"greatest(us, {clock.ceil_to('rule_from_us', period_us)})"
    return (
        metric_readings.join(rules, list(RULE_KEY))
        .filter(f"{first_check} < least(us + checks * {period_us}L, rule_to_us)")
        .withColumn("us", *to_columns(first_check))
    )


def state_change_candidates(rule_readings: DataFrame) -> DataFrame:
    """Keep the readings that could change any prior alert state: each rule's first reading and threshold crossings."""
    breach_status = "IF(isnan(value), -1, int(value > threshold))"
    status_changed = f"NOT {breach_status} <=> lag({breach_status}) {over(RULE_KEY, ['us'])} AS turns"
    return rule_readings.selectExpr("*", status_changed).filter("turns").drop("turns")


def rule_history(
    thresholds: DataFrame,
    zones: DataFrame,
    cameras: DataFrame,
    zone_entries: DataFrame,
    camera_entries: DataFrame,
) -> DataFrame:
    """Build the version history of :func:`alert_rules` from config document changes.

    Each version is in effect from ``rule_from_us`` (inclusive) to ``rule_to_us`` (exclusive).
    """
    by_zone = thresholds.groupBy(*to_columns("zone_id AS id"))
    zone_configs = zones.join(
        by_zone.agg(
            *to_columns("collect_list(struct(metric, threshold, level)) AS thresholds")
        ),
        "id",
    )
    threshold_history = build_version_history(
        zone_configs, zone_entries, "name", "camera_id", "thresholds"
    ).selectExpr(
        "id AS zone_id",
        "name AS zone_name",
        "camera_id",
        "from_us",
        "to_us",
        "inline(thresholds)",
    )
    camera_history = build_version_history(cameras, camera_entries, "name").selectExpr(
        "id AS camera_id", "struct(*) AS camera"
    )
    return (
        threshold_history.filter(_IS_VALID_RULE)
        .join(camera_history, "camera_id")
        .selectExpr(
            *RULE_KEY,
            "threshold",
            "level",
            "zone_name",
            "camera.name AS camera_name",
            "greatest(from_us, camera.from_us) AS rule_from_us",
            "least(to_us, camera.to_us) AS rule_to_us",
        )
        .filter("rule_from_us < rule_to_us")
    )


def episodes(
    events: DataFrame,
    thresholds: DataFrame,
    zone_lookup: DataFrame,
    until: datetime,
    period: timedelta = CHECK_PERIOD,
) -> DataFrame:
    """Return one row per alert: trigger and resolve times, peak value, and check counts with and without a value."""
    return (
        _with_breach_flags(
            readings(events, thresholds, until, period).join(
                _valid_thresholds(thresholds), list(RULE_KEY)
            )
        )
        .selectExpr(
            "*",
            f"count_if(above AND NOT was_above) {over(RULE_KEY, ['us'], ROWS_THROUGH_CURRENT)} AS episode",
            f"lead(us) {over(RULE_KEY, ['us'])} AS next_us",
        )
        .filter("above")
        .groupBy(*RULE_KEY, "episode")
        .agg(
            *to_columns(
                "min(us) AS triggered_us",
                "max_by(next_us, us) AS resolved_us",
                "sum(checks) AS checks_above",
                "max(value) AS peak_value",
            )
        )
        .join(zone_lookup, "zone_id")
        .selectExpr(
            *RULE_KEY,
            "timestamp_micros(triggered_us) AS triggered_ts",
            "timestamp_micros(resolved_us) AS resolved_ts",
            "checks_above",
            f"(coalesce(resolved_us, {_check_times(None, until, period).stop}L) - triggered_us) div {clock.to_micros(period)}L"
            " - checks_above AS checks_held",
            "peak_value",
        )
    )


def threshold_sweep(
    events: DataFrame,
    zones: DataFrame,
    until: datetime,
    candidates: Sequence[int] = range(1, 13),
    period: timedelta = CHECK_PERIOD,
) -> DataFrame:
    """For each zone and candidate occupancy threshold, count the checks above it and the alerts it would have raised."""
    outcome_structs = ", ".join(
        f"struct({threshold} AS threshold, sum(IF(value > {threshold}, checks, 0)) AS checks_above,"
        f" count_if(value > {threshold} AND (before > {threshold}) IS NOT TRUE) AS alerts)"
        for threshold in candidates
    )
    default_structs = ", ".join(
        f"struct({threshold} AS threshold, 0L AS checks_above, 0L AS alerts)"
        for threshold in candidates
    )
    zone_outcomes = (
        _occupancy_readings(events, _check_times(None, until, period))
        .selectExpr("*", f"lag(value) {over(['zone_id'], ['us'])} AS before")
        .groupBy("zone_id")
        .agg(*to_columns(f"array({outcome_structs}) AS outcomes"))
    )
    return (
        zones.selectExpr("id AS zone_id")
        .join(zone_outcomes, "zone_id", "left")
        .selectExpr("zone_id", f"inline(coalesce(outcomes, array({default_structs})))")
    )


def _with_breach_flags(rule_readings: DataFrame) -> DataFrame:
    was_above = f"lag(value > threshold, 1, false) {over(RULE_KEY, ['us'])}"
    return rule_readings.selectExpr(
        "*", "value > threshold AS above", f"{was_above} AS was_above"
    )
