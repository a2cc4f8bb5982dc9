"""Command-line interface: ``python -m footfall <command> --warehouse <folder> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import SparkSession

from footfall import plans
from footfall.functions import clock
from footfall.functions.hours import DEFAULT_TIME_ZONE
from footfall.jobs import config, events, footage, live, reports, retention, rollups
from footfall.session import build_session
from footfall.sources import documents, tables
from footfall.sources.warehouse import Warehouse
from footfall.streaming import feeds
from footfall.streaming.aggregates import (
    HourlyOccupancy,
    MinuteDwell,
    MinuteStats,
    TrailingDwell,
)
from footfall.streaming.alerts import ThresholdAlerts
from footfall.streaming.backlog import get_pending_batches
from footfall.streaming.events import DetectionIngest, EventDedup
from footfall.streaming.footage import (
    CameraOutages,
    CaptureIngest,
    QueuedTransitions,
    ZoneTransitions,
)
from footfall.streaming.ghosts import GhostExpiries
from footfall.streaming.job import Follower
from footfall.streaming.live import LiveSnapshot
from footfall.streaming.rules import ChangingRuleAlerts, ConfiguredIngest
from footfall.streaming.timed import TimedFollower

# Streaming job -> (source directories, optional function that builds a single input stream from them).
STREAMS = {
    CaptureIngest: (dict(queue=tables.FRAMES_RAW), None),
    ZoneTransitions: (dict(frames=tables.FRAMES, tracks=tables.TRACKS), feeds.footage),
    QueuedTransitions: (dict(queue=tables.FOOTAGE_QUEUE), None),
    DetectionIngest: (dict(queue=tables.DETECTIONS_RAW), None),
    ConfiguredIngest: (
        dict(queue=tables.DETECTIONS_RAW, documents=tables.CONFIG_DOCS),
        feeds.messages_and_documents,
    ),
    EventDedup: (dict(queue=tables.DETECTIONS_RAW), feeds.queued_events),
    CameraOutages: (dict(frames=tables.FRAMES), None),
}
POLLING_JOBS = {
    job.name.replace("_", "-"): job
    for job in (
        LiveSnapshot,
        ThresholdAlerts,
        ChangingRuleAlerts,
        GhostExpiries,
        HourlyOccupancy,
        MinuteStats,
        MinuteDwell,
        TrailingDwell,
    )
}
# Parsers for named query arguments, keyed by type annotation.
QUERY_ARGUMENT_PARSERS = {
    "datetime": clock.instant,
    "date": date.fromisoformat,
    "int": int,
    "str": str,
}

Options = argparse.Namespace


def sync_config(warehouse: Warehouse, options: Options) -> None:
    """Apply configuration documents to tenants, cameras, zones and thresholds, and record zone version history."""
    if options.files:
        config_df = documents.read_config_files(warehouse.spark, options.files)
    else:
        config_df = tables.CONFIG_DOCS.read(warehouse.spark, options.documents)
    config.sync_config(
        warehouse, config_df, [*config.CONFIG_TABLES, tables.ZONE_HISTORY]
    )
    warehouse.read(tables.REFUSED_CONFIG_DOCS).groupBy("reason").count().show()


def decode_frames(warehouse: Warehouse, options: Options) -> None:
    """Decode images from the capture queue and store them by date and camera."""
    footage.decode_frames(
        warehouse, tables.FRAMES_RAW.read(warehouse.spark, options.queue)
    )


def track(warehouse: Warehouse, options: Options) -> None:
    """Assign track ids to detected bounding boxes and store them with their frames."""
    frames_df = tables.FRAMES.read(warehouse.spark, options.frames)
    footage.track_detections(
        warehouse, frames_df, tables.TRACKS.read(warehouse.spark, options.boxes)
    )


def annotate(warehouse: Warehouse, options: Options) -> None:
    """Draw bounding boxes and zones on each camera's latest stored image."""
    footage.annotate_latest_images(
        warehouse, footage.read_images(warehouse, options.date, options.camera)
    )


def transitions(warehouse: Warehouse, options: Options) -> None:
    """Generate enter and exit messages from the stored frames and bounding boxes."""
    footage.emit_transitions(warehouse, options.camera)


def reprocess(warehouse: Warehouse, options: Options) -> None:
    """Reprocess the stored frames and bounding boxes into events and hourly metrics."""
    footage.reprocess_footage(warehouse)


def ingest(warehouse: Warehouse, options: Options) -> None:
    """Append valid messages from a queue, or from the "transitions" output, to the event table."""
    if options.queue:
        queue_df = tables.DETECTIONS_RAW.read(warehouse.spark, options.queue)
    else:
        messages_df = warehouse.read(tables.DETECTION_MESSAGES).select("value")
        queue_df = documents.assign_queue_offsets(
            messages_df, options.transitions_after_seq
        )
    events.ingest_detections(warehouse, queue_df)


def snapshot(warehouse: Warehouse, options: Options) -> None:
    """Publish the dashboard's JSON snapshot."""
    live.publish_snapshot(warehouse, options.now)


def check_alerts(warehouse: Warehouse, options: Options) -> None:
    """Run one threshold check and write notifications to the outbox."""
    live.check_alerts_once(warehouse, options.now)


def replay_alerts(warehouse: Warehouse, options: Options) -> None:
    """Replay the periodic threshold check over the full event history."""
    live.replay_alerts(warehouse, options.until, options.period)


def rollup(warehouse: Warehouse, options: Options) -> None:
    """Aggregate one hour into the hourly table."""
    rollups.roll_up_hour(warehouse, options.hour)


def backfill(warehouse: Warehouse, options: Options) -> None:
    """Backfill the hourly table for a range of hours."""
    rollups.backfill(warehouse, options.first_hour, options.last_hour)


def catch_up(warehouse: Warehouse, options: Options) -> None:
    """Ingest a queue backlog and recompute the affected hours."""
    rollups.catch_up(
        warehouse,
        tables.DETECTIONS_RAW.read(warehouse.spark, options.queue),
        options.last_hour,
    )


def report(warehouse: Warehouse, options: Options) -> None:
    """Write last week's report: a section per zone, or an executive summary per site."""
    (reports.write_summary if options.summary else reports.write_report)(
        warehouse, options.today, options.time_zone
    )


def print_report(warehouse: Warehouse, options: Options) -> None:
    """Print the full text of a stored weekly report."""
    for part in reports.read_report(
        warehouse, options.monday, options.monday + timedelta(weeks=1)
    ):
        print(part, end="\n\n")


def rebuild_reports(warehouse: Warehouse, options: Options) -> None:
    """Rebuild every weekly report that is due and has data."""
    reports.rebuild_reports(warehouse, options.now, options.time_zone)


def business_days(warehouse: Warehouse, options: Options) -> None:
    """Aggregate a time range by local hour and day in the given time zone."""
    rollups.roll_up_business_days(
        warehouse, options.start, options.end, options.time_zone
    )


def lay_out(warehouse: Warehouse, options: Options) -> None:
    """Copy the exported events into the warehouse, partitioned by hour."""
    events.partition_events_by_hour(warehouse)


def repair_events(warehouse: Warehouse, options: Options) -> None:
    """Write a copy of the event history with missing enter and exit events imputed."""
    events.repair_history(warehouse, options.now)


def archive(warehouse: Warehouse, options: Options) -> None:
    """Move old events from the event table to the archive, without affecting later rollups and snapshots."""
    retention.archive_events(
        warehouse, options.before, [POLLING_JOBS[name].name for name in options.retired]
    )


def backlog(warehouse: Warehouse, options: Options) -> None:
    """Show the number of pending event table batches for each consumer."""
    for consumer, pending_batches in get_pending_batches(warehouse).items():
        print(f"{consumer.replace('_', '-')}: {len(pending_batches)}")


def stream(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    sources, combine = STREAMS[options.job]
    source_dfs = [
        feeds.watch_folder(
            warehouse.spark,
            getattr(options, source_name),
            table.schema,
            options.files_per_batch,
        )
        for source_name, table in sources.items()
    ]
    consumers = [
        _create_polling_job(POLLING_JOBS[name], warehouse, options)
        for name in options.keep
    ]
    job_kwargs = (
        dict(batch_size=options.messages_per_batch)
        if issubclass(options.job, DetectionIngest)
        else {}
    )
    job = options.job(warehouse, consumers, **job_kwargs)
    stream_df = combine(*source_dfs) if combine else source_dfs[0]
    if options.once:
        job.catch_up(stream_df)
        if options.final:
            job.finish(stream_df)
    else:
        job.run(stream_df, options.every, options.retries)


def follow(warehouse: Warehouse, options: Options) -> None:
    """Run an event table consumer independently of the jobs that write to the table."""
    job = _create_polling_job(options.job, warehouse, options)
    if options.once:
        job.catch_up()
        if options.final:
            job.finish()
    else:
        job.run(options.every, options.retries)


def _create_polling_job(
    job_cls: type[Follower], warehouse: Warehouse, options: Options
) -> Follower:
    option_names = ["lateness", "patience", "until"] * issubclass(
        job_cls, TimedFollower
    )
    option_names += ["since", "in_id_order"] * issubclass(job_cls, ThresholdAlerts)
    return job_cls(warehouse, **{name: getattr(options, name) for name in option_names})


def query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a directory of exported tables, or list the queries if no name is given."""
    queries = plans.named_queries()
    if options.name is None:
        print(
            *(
                f"{name}: {inspect.getdoc(query_fn)}"
                for name, query_fn in queries.items()
            ),
            sep="\n",
        )
        return
    query_fn = queries[options.name]
    df = query_fn(
        spark,
        options.export,
        **{name: getattr(options, name) for name in _get_query_parameters(query_fn)},
    )
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def _get_query_parameters(query_fn: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(query_fn).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if name not in ("spark", "data_dir")
    }


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _add_command(
    commands, run: Callable, name: str = "", about: str = ""
) -> argparse.ArgumentParser:
    about = (about or run.__doc__).splitlines()[0]
    command = commands.add_parser(
        (name or run.__name__).replace("_", "-"), help=about, description=about
    )
    command.set_defaults(run=run)
    command.add_argument(
        "--export", help="folder of <table>.parquet exports to start from; only read"
    )
    command.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    return command


def _add_batch_commands(commands) -> None:
    add = partial(_add_command, commands)
    queue_help = "Parquet table of seq and value"
    time_zone_help = "a name such as Europe/Madrid; default: UTC-5 all year"

    source_group = add(sync_config).add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--files", help="JSON or YAML files, applied in the order of their names"
    )
    source_group.add_argument(
        "--documents", help="Parquet table of doc_id, loaded_at and body"
    )

    add(decode_frames).add_argument("--queue", required=True, help=queue_help)
    command = add(track)
    command.add_argument(
        "--frames",
        required=True,
        help="Parquet table of camera_id and frame_ts, empty frames too",
    )
    command.add_argument(
        "--boxes",
        required=True,
        help="Parquet table of camera_id, frame_ts, box_no and corners",
    )
    command = add(annotate)
    command.add_argument(
        "--date", type=date.fromisoformat, help="only the pictures of this UTC date"
    )
    command.add_argument("--camera", type=int, help="only this camera")
    add(transitions).add_argument("--camera", type=int, help="only this camera")
    add(reprocess)

    source_group = add(ingest).add_mutually_exclusive_group(required=True)
    source_group.add_argument("--queue", help=queue_help)
    source_group.add_argument(
        "--transitions-after-seq",
        type=int,
        help="number the written messages on from here",
    )

    for run in (snapshot, check_alerts):
        add(run).add_argument(
            "--now", type=clock.instant, help="default: the current time"
        )
    command = add(replay_alerts)
    command.add_argument(
        "--until",
        type=clock.instant,
        help="time of the last check; default: the current time",
    )
    command.add_argument(
        "--period", type=_seconds, default="30", help="seconds between checks"
    )

    add(rollup).add_argument(
        "--hour",
        type=clock.instant,
        help="a time within the hour; default: the previous hour",
    )
    command = add(backfill)
    command.add_argument("--first-hour", type=clock.instant, required=True)
    command.add_argument("--last-hour", type=clock.instant, required=True)
    command = add(catch_up)
    command.add_argument("--queue", required=True, help=queue_help)
    command.add_argument("--last-hour", type=clock.instant, required=True)

    command = add(report)
    command.add_argument(
        "--today", type=date.fromisoformat, help="default: the current local date"
    )
    command.add_argument(
        "--summary", action="store_true", help="write the executive summary"
    )
    command.add_argument("--time-zone", help=time_zone_help)
    add(print_report).add_argument(
        "--monday", type=date.fromisoformat, required=True, help="the week's first day"
    )
    command = add(rebuild_reports)
    command.add_argument("--now", type=clock.instant, help="default: the current time")
    command.add_argument("--time-zone", help=time_zone_help)

    command = add(business_days)
    command.add_argument("--start", type=clock.instant, required=True)
    command.add_argument("--end", type=clock.instant, required=True)
    command.add_argument(
        "--time-zone", default=DEFAULT_TIME_ZONE, help="default: %(default)s"
    )

    add(lay_out)
    add(repair_events).add_argument(
        "--now", type=clock.instant, help="default: the current time"
    )
    command = add(archive)
    command.add_argument(
        "--before",
        type=clock.instant,
        required=True,
        help="a time in the first hour to keep",
    )
    command.add_argument(
        "--retired",
        nargs="+",
        choices=POLLING_JOBS,
        default=[],
        help="followers not to wait for",
    )
    add(backlog)


def _add_stream_commands(commands) -> None:
    job_parsers = commands.add_parser("stream", help=stream.__doc__).add_subparsers(
        required=True, metavar="job"
    )
    for job_cls, (sources, _) in STREAMS.items():
        command = _add_command(job_parsers, stream, job_cls.name, job_cls.__doc__)
        command.set_defaults(job=job_cls, keep=[])
        for source_name in sources:
            command.add_argument(
                f"--{source_name}", required=True, help="folder to watch"
            )
        command.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
        if issubclass(job_cls, DetectionIngest):
            command.add_argument(
                "--messages-per-batch", type=int, help="default: all that have arrived"
            )
        if issubclass(job_cls, (DetectionIngest, ZoneTransitions, QueuedTransitions)):
            command.add_argument(
                "--keep",
                nargs="+",
                choices=POLLING_JOBS,
                help="followers to run in this process too",
            )
            _add_clock_options(command, ThresholdAlerts)
        _add_trigger_options(command)


def _add_follow_commands(commands) -> None:
    job_parsers = commands.add_parser("follow", help=follow.__doc__).add_subparsers(
        required=True, metavar="job"
    )
    for job_cls in POLLING_JOBS.values():
        command = _add_command(job_parsers, follow, job_cls.name, job_cls.__doc__)
        command.set_defaults(job=job_cls)
        _add_clock_options(command, job_cls)
        _add_trigger_options(command)


def _add_trigger_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--every", type=_seconds, help="seconds between batches")
    command.add_argument(
        "--retries",
        type=int,
        default=10,
        help="restarts of a failing query; default: %(default)s",
    )
    command.add_argument(
        "--once", action="store_true", help="handle what has arrived and stop"
    )
    command.add_argument(
        "--final",
        action="store_true",
        help="with --once: nothing more will arrive, so wait for none",
    )


def _add_clock_options(
    command: argparse.ArgumentParser, job_cls: type[Follower]
) -> None:
    if issubclass(job_cls, TimedFollower):
        command.add_argument(
            "--lateness",
            type=_seconds,
            default="0",
            help="seconds to wait for older events",
        )
        command.add_argument(
            "--patience",
            type=_seconds,
            default="30",
            help="seconds more to wait while none come",
        )
        command.add_argument(
            "--until", type=clock.instant, help="the last time to write anything for"
        )
    if issubclass(job_cls, ThresholdAlerts):
        command.add_argument(
            "--since",
            type=clock.instant,
            help="the first check; default: that of the first event",
        )
        command.add_argument(
            "--in-id-order", action="store_true", help="close checks message by message"
        )


def _add_query_commands(commands) -> None:
    query_parser = commands.add_parser("query", help=query.__doc__)
    query_parser.set_defaults(run=query)
    subparsers = query_parser.add_subparsers(dest="name", metavar="name")
    for name, query_fn in plans.named_queries().items():
        command = subparsers.add_parser(name, description=inspect.getdoc(query_fn))
        command.add_argument(
            "--export",
            required=True,
            help="folder of <table>.parquet exports; only read",
        )
        command.add_argument(
            "--output",
            help="new folder for the whole result; without it the first rows are shown",
        )
        for param_name, parameter in _get_query_parameters(query_fn).items():
            flag = f"--{param_name.replace('_', '-')}"
            parse_value = QUERY_ARGUMENT_PARSERS[
                parameter.annotation.removesuffix(" | None")
            ]
            command.add_argument(
                flag,
                type=parse_value,
                default=parameter.default,
                help="default: %(default)s",
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Times are ISO-8601; without an offset, UTC-5."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    _add_batch_commands(commands)
    _add_stream_commands(commands)
    _add_follow_commands(commands)
    _add_query_commands(commands)

    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    options.run(
        (
            spark
            if options.run is query
            else Warehouse(spark, options.warehouse, options.export)
        ),
        options,
    )
