"""Skew-resistant window operations on time-ordered rows.

``Window.partitionBy(camera)`` sends a camera's whole history to one task. These operators partition
their windows by key *and time slice*, then reconcile slice boundaries using at most two rows per slice.
A task therefore processes one slice of a hot key, or a few rows from each of its slices. Results never
depend on the slice length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import clock, to_columns
from footfall.session import materialize, enable_exchange_reuse

EVENT_SLICE_SECONDS = "spark.footfall.eventSliceSeconds"
FOOTAGE_SLICE_SECONDS = "spark.footfall.footageSliceSeconds"
ID_BLOCK_BITS = "spark.footfall.idBlockBits"

ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def event_slice(df: DataFrame, micros: str = "unix_micros(ts)") -> str:
    """Return SQL for an event's time slice index. Slices are ten minutes unless set in the session config."""
    return _slice(df, micros, EVENT_SLICE_SECONDS, 600)


def footage_slice(df: DataFrame, micros: str = "unix_micros(frame_ts)") -> str:
    """Return SQL for a frame's time slice index. Slices are one minute unless set in the session config."""
    return _slice(df, micros, FOOTAGE_SLICE_SECONDS, 60)


def event_subpartition(df: DataFrame, time_col: str = "ts") -> str:
    """Return a SQL struct of event time and id block. Blocks span 2^20 ids unless set in the session config."""
    return f"struct({time_col}, shiftright(id, {int(df.sparkSession.conf.get(ID_BLOCK_BITS, '20'))}) AS ids)"


def _slice(df: DataFrame, micros: str, conf_key: str, default_seconds: int) -> str:
    seconds = int(df.sparkSession.conf.get(conf_key, str(default_seconds)))
    return f"({micros} div {seconds * clock.SECOND}L)"


def over(keys: Sequence[str], order: Sequence[str] = (), frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    order_clause = f" ORDER BY {', '.join(order)} {frame}" if order else ""
    return f"OVER (PARTITION BY {', '.join(keys)}{order_clause})"


def hash_prefixed_keys(*keys: str) -> list[str]:
    """Prepend a hash to the window keys, since Spark's fast prefix sort applies only to the first column."""
    return [f"xxhash64({', '.join(keys)})", *keys]


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_slice: str,
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    part: str | None = None,
) -> DataFrame:
    """Add ``lag`` and ``lead`` values for each key in the given order.

    ``previous`` and ``following`` map new column names to expressions. Values are computed within each
    slice first. Only the first and last row of each slice then share one window partition per key.

    Shorter slices cannot fix skew from rows with the same timestamp, such as duplicate events. In that case,
    ``part`` splits slices into subpartitions of consecutive rows, at the cost of an extra shuffle. Only the
    boundary rows of each subpartition are combined at the next level.
    """
    offset_specs = [
        (name, f"lag({value})", "_is_first") for name, value in (previous or {}).items()
    ]
    offset_specs += [
        (name, f"lead({value})", "_is_last")
        for name, value in (following or {}).items()
    ]
    offset_specs += [
        ("_is_first", "lag(false, 1, true)", "_is_first"),
        ("_is_last", "lead(false, 1, true)", "_is_last"),
    ]
    partition_exprs = (
        {"_part": part, "_slice": time_slice} if part else {"_slice": time_slice}
    )
    partition_keys = [*keys, *partition_exprs]
    window = over(hash_prefixed_keys(*partition_keys), order)

    result = df.selectExpr(
        "*", *(f"{value} AS {column}" for column, value in partition_exprs.items())
    ).repartition(*partition_keys)
    result = result.selectExpr(
        "*", *(f"{expr} {window} AS {name}" for name, expr, _ in offset_specs)
    )
    boundary_exprs = [
        f"IF({is_boundary}, {expr} {window}, {name}) AS {name}"
        for name, expr, is_boundary in offset_specs
    ]
    for column in partition_exprs:
        rekeyed = result.withColumn(
            column, F.expr(f"IF(_is_first OR _is_last, NULL, {column})")
        )
        result = rekeyed.repartition(*partition_keys).selectExpr(
            *df.columns, *partition_exprs, *boundary_exprs
        )
    return result.select(*df.columns, *(previous or {}), *(following or {}))


def merge_runs(
    segments: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_slice: str,
    *,
    remember: Sequence[str],
    continues: str,
    totals: Mapping[str, str],
) -> DataFrame:
    """Merge each key's consecutive segments into one row per run (gaps and islands).

    A segment extends the preceding run if ``continues`` is true, where ``previous_<column>`` is the
    lagged value of each column in ``remember``. ``totals`` maps every other column to the aggregate
    that combines a run's segments; it may use the lagged values and the ``continued`` flag.
    A run is itself a segment, so the same merge is applied within slices and then across their boundaries.
    """

    def merge_segments(
        df: DataFrame, partition_col: str, slice_operator: str
    ) -> DataFrame:
        partition_keys = hash_prefixed_keys(*keys, partition_col)
        lag_exprs = (
            f"lag({name}) {over(partition_keys, order)} AS previous_{name}"
            for name in (*remember, "_slice")
        )
        continued = (
            f"((previous__slice {slice_operator} _slice AND ({continues})) IS TRUE)"
        )
        run_id = f"count_if(NOT {continued}) {over(partition_keys, order, ROWS_THROUGH_CURRENT)}"
        return (
            df.selectExpr("*", *lag_exprs)
            .selectExpr("*", f"{continued} AS continued", f"{run_id} AS _run")
            .groupBy(*keys, partition_col, "_run")
            .agg(
                *to_columns(
                    *(f"{agg_expr} AS {name}" for name, agg_expr in totals.items())
                )
            )
        )

    is_boundary = f"_run = 1 OR lead(false, 1, true) {over(hash_prefixed_keys(*keys, '_slice'), ['_run'])}"
    runs = merge_segments(
        _repartition_by_slice(segments, keys, time_slice), "_slice", "="
    )
    runs = runs.selectExpr(
        *keys, "_slice", *totals, f"IF({is_boundary}, NULL, _slice) AS _lane"
    )
    return merge_segments(runs.repartition(*keys, "_lane"), "_lane", "!=").drop(
        "_lane", "_run"
    )


def running_level(
    deltas: DataFrame, keys: Sequence[str], *count_cols: str
) -> DataFrame:
    """Compute a running total per key over time.

    ``deltas`` has the keys, ``us`` (epoch microseconds), ``net`` and any extra ``count_cols``. The result
    has one row per key and timestamp with their sums, ``level`` (the inclusive cumulative sum of ``net``)
    and ``next_us``. Each slice is seeded with one extra row holding the total of all earlier slices.
    """
    time_slice = event_slice(deltas, "us")
    sums = to_columns(*(f"sum({name}) AS {name}" for name in ("net", *count_cols)))
    timestamp_totals = enable_exchange_reuse(
        deltas.groupBy(*keys, "us").agg(*sums)
    ).selectExpr("*", f"{time_slice} AS _slice")
    slice_offsets = (
        timestamp_totals.groupBy(*keys, "_slice")
        .agg(*to_columns("sum(net) AS net", "min(us) AS first_us"))
        .selectExpr(
            *keys,
            "_slice",
            f"sum(net) {over(keys, ['_slice'], ROWS_BEFORE_CURRENT)} AS net",
            f"lead(first_us) {over(keys, ['_slice'])} AS _resumes_us",
        )
    )
    partition_keys = hash_prefixed_keys(*keys, "_slice")
    order = ["us NULLS FIRST"]
    return (
        timestamp_totals.unionByName(slice_offsets, allowMissingColumns=True)
        .repartition(*keys, "_slice")
        .selectExpr(
            *keys,
            "us",
            "net",
            *count_cols,
            f"sum(net) {over(partition_keys, order, ROWS_THROUGH_CURRENT)} AS level",
            f"coalesce(lead(us) {over(partition_keys, order)}, first(_resumes_us) {over(partition_keys, order, ROWS_THROUGH_CURRENT)}) AS next_us",
        )
        .filter("us IS NOT NULL")
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    block_bits: Sequence[int] = (20, 22),
) -> DataFrame:
    """Add ``output_col``: the maximum ``value_col`` over rows with the same non-null key and a lower ``order_col``.

    ``order_col`` holds unique 64-bit integers. Dropping their low bits groups them into blocks, and those
    into larger blocks, so no window partition exceeds 2^22 rows regardless of the distribution.
    """
    if not block_bits:
        return df.selectExpr(
            "*",
            f"max({value_col}) {over(keys, [order_col], ROWS_BEFORE_CURRENT)} AS {output_col}",
        )
    block_col = f"_block{len(block_bits)}"
    partition_keys = [*keys, block_col]
    with_blocks = df.selectExpr(
        "*", f"shiftright({order_col}, {block_bits[0]}) AS {block_col}"
    )
    block_maxima = with_blocks.groupBy(*partition_keys).agg(
        F.max(value_col).alias(value_col)
    )
    preceding_maxima = with_preceding_max(
        block_maxima, keys, block_col, value_col, "_carry", block_bits[1:]
    ).drop(value_col)
    return with_blocks.join(preceding_maxima, partition_keys, "left").selectExpr(
        *df.columns,
        f"greatest(_carry, max({value_col}) {over(partition_keys, [order_col], ROWS_BEFORE_CURRENT)}) AS {output_col}",
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers per non-null key in ``order``, nulls last, without moving all rows to one task.

    Rows are numbered within each partition after a distributed sort, then offset by earlier partitions' row counts.
    """
    row_bits = (
        33  # monotonically_increasing_id is the partition id followed by this many bits
    )
    sorted_df = materialize(
        df.orderBy(
            *(F.asc_nulls_last(column) for column in (*keys, *order))
        ).selectExpr("*", "monotonically_increasing_id() AS _serial")
    ).selectExpr("*", f"shiftright(_serial, {row_bits}) AS _part")
    partition_keys = [*keys, "_part"]
    # There is only one row per key and partition, so a single window partition is safe even without keys.
    preceding_count = (
        f"sum(_rows) {over([*keys, 'sign(_rows)'], ['_part'], ROWS_BEFORE_CURRENT)}"
    )
    offsets = (
        sorted_df.groupBy(*partition_keys)
        .agg(*to_columns("count(*) AS _rows", "min(_serial) AS _first"))
        .selectExpr(
            *partition_keys, f"coalesce({preceding_count}, 0) - _first + 1 AS _offset"
        )
    )
    return sorted_df.join(offsets, partition_keys).selectExpr(
        *df.columns, f"_serial + _offset AS {output_col}"
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key with their ``position``. Spark limits each partition before the shuffle."""
    return df.selectExpr(
        "*", f"row_number() {over(hash_prefixed_keys(*keys), order)} AS position"
    ).filter(f"position <= {n}")


def _repartition_by_slice(
    df: DataFrame, keys: Sequence[str], time_slice: str
) -> DataFrame:
    # Without the explicit shuffle Spark would keep an earlier partitioning by the hot key alone.
    return df.selectExpr("*", f"{time_slice} AS _slice").repartition(*keys, "_slice")
