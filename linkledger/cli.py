"""Command-line interface: one subcommand per batch job, one for streams and one for named queries."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from linkledger.jobs import (
    landing,
    late_sessions,
    order_changes,
    order_history,
    publish,
    refresh,
    validation,
)
from linkledger.named import named_queries
from linkledger.operators.scratch import scratch_scope
from linkledger.plans.run import Run
from linkledger.session import build_session
from linkledger.settings import Settings
from linkledger.sources.partitioned_table import PartitionedTable
from linkledger.sources.readers import Sources
from linkledger.sources.retention import GRACE_PERIOD, expire_versions
from linkledger.sources.stored_settings import load_stored_settings
from linkledger.streaming.wiring import StreamFactory

STREAMS = [name for name in vars(StreamFactory) if not name.startswith("_")]


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("linkledger").setLevel(logging.INFO)
    if "source" not in args:
        args.command(args, PartitionedTable.open(build_session(), args.target))
        return
    try:
        overrides = json.loads(args.settings.read_text()) if args.settings else {}
        if args.run_date:
            overrides["run_date"] = args.run_date.isoformat()
        stored_settings = (
            load_stored_settings(build_session(), args.target)
            if args.command in (_stream, _refresh)
            else None
        )
        settings = Settings.from_dict(overrides, stored_settings)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"bad settings: {error}")
    with scratch_scope():
        args.command(args, _load_sources(args, settings), settings)


def _report(args: Namespace, sources: Sources, settings: Settings) -> None:
    """Replace the attribution report."""
    report_df = publish.publish_report(
        sources, args.target, settings, name=args.table_name
    )
    print(f"{report_df.count()} rows: {publish.build_report_description(settings)}")


def _history(args: Namespace, sources: Sources, settings: Settings) -> None:
    """Overwrite the run's days in the report history table, keeping all earlier days."""
    publish.extend_history(Run(sources, settings), args.target, name=args.table_name)


def _backfill(args: Namespace, sources: Sources, settings: Settings) -> None:
    """Store a snapshot of the report for each run date that lacks one."""
    publish.backfill(
        sources,
        args.target,
        args.first_run,
        settings.run_date,
        settings,
        name=args.table_name,
    )


def _refresh(args: Namespace, sources: Sources, settings: Settings) -> None:
    """Update a report with late sessions and order changes, reusing the settings from its first run."""
    changes = sources.table("order_changes")
    dump_lines = sources.table("session_dump")
    refresh.refresh_report(
        sources, changes, dump_lines, args.target, settings, name=args.table_name
    )


def _order_history(args: Namespace, sources: Sources, settings: Settings) -> None:
    """Merge the change log into a history table of each order's states over time."""
    changes = sources.table("order_changes")
    order_history.extend_order_history(
        sources.orders, changes, args.target, name=args.table_name
    )


def _name(args: Namespace, table: PartitionedTable) -> None:
    """Register a job's output table in the catalog. Later runs keep the entry up to date."""
    table.keep_name(args.table_name)


def _expired(args: Namespace, table: PartitionedTable) -> None:
    """List the folders of a table that no reader or writer needs any more, one per line, for deletion."""
    for path in expire_versions(
        table, timedelta(hours=args.grace_hours)
    ).left_by_earlier_runs:
        print(path)


def _land(args: Namespace, sources: Sources, settings: Settings) -> None:
    """Copy the sources into tables partitioned by day."""
    landing.land_sources(sources, args.target, args.days).groupBy("source").sum().show()


def _validate(args: Namespace, sources: Sources, settings: Settings) -> None:
    """Count and quarantine invalid source rows."""
    validation.validate_sources(sources, args.target, settings).show(truncate=False)


def _load_dump(args: Namespace, sources: Sources, settings: Settings) -> None:
    """Load the JSON session export into a typed table."""
    late_sessions.load_dump(sources.table("session_dump"), args.target).groupBy(
        "status"
    ).count().show()


def _merge_sessions(args: Namespace, sources: Sources, settings: Settings) -> None:
    """Upsert exported sessions into a copy of the session table."""
    late_sessions.merge_late_sessions(
        sources.sessions, sources.table("session_dump"), args.target
    )


def _apply_changes(args: Namespace, sources: Sources, settings: Settings) -> None:
    """Merge the change log into a copy of the order table."""
    order_changes.apply_order_changes(
        sources.orders, sources.table("order_changes"), args.target
    )


def _stream(args: Namespace, sources: Sources, settings: Settings) -> None:
    """Stream files from a data directory into a table. Restarts reuse the settings from the first run."""
    streams = StreamFactory(
        sources.spark, args.source, args.target, settings, args.files_per_batch
    )
    getattr(streams, args.name)().start(
        args.every, name=args.table_name
    ).awaitTermination()


def _query(args: Namespace, sources: Sources, settings: Settings) -> None:
    """Run a named query, and show its first rows or write them all to a new folder."""
    query = named_queries()[args.name]
    options = (
        {"settings": settings}
        if "settings" in inspect.signature(query).parameters
        else {}
    )
    result_df = query(sources.spark, args.source, **options)
    if args.target:
        result_df.write.parquet(args.target)
    else:
        result_df.show(truncate=40)


def _load_sources(args: Namespace, settings: Settings) -> Sources:
    spark = build_session()
    if args.layout == "catalog":
        return Sources.in_catalog(spark, args.source)
    if args.layout == "landed":
        is_single_run = args.command in (_report, _history)
        return landing.landed_sources(
            spark, args.source, settings if is_single_run else None
        )
    return Sources.in_folder(spark, args.source, check=True)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="linkledger", description="Landing-link attribution on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., None], *other_layouts: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(command=handler, layout="folder")
        command.add_argument(
            "--source", required=True, help="where the source tables are"
        )
        command.add_argument(
            "--target", required=handler is not _query, help="the folder to write to"
        )
        command.add_argument(
            "--run-date", type=date.fromisoformat, help="default: today in UTC"
        )
        command.add_argument(
            "--settings", type=Path, help="a JSON file of settings to change"
        )
        if handler in (_report, _history, _backfill, _refresh, _order_history, _stream):
            command.add_argument(
                "--name", dest="table_name", help="a catalog name for the table"
            )
        if other_layouts:
            command.add_argument(
                "--layout",
                choices=["folder", *other_layouts],
                help="what --source names",
            )
        return command

    add_command("report", _report, "catalog", "landed")
    add_command("history", _history, "catalog", "landed")
    backfill = add_command("backfill", _backfill, "catalog", "landed")
    backfill.add_argument(
        "--first-run", type=date.fromisoformat, required=True, help="up to --run-date"
    )
    add_command("refresh", _refresh, "catalog")
    land = add_command("land", _land, "catalog")
    land.add_argument("--days", type=date.fromisoformat, nargs="+", help="default: all")
    add_command("validate", _validate, "catalog", "landed")
    add_command("load-dump", _load_dump, "catalog")
    add_command("merge-sessions", _merge_sessions, "catalog")
    add_command("apply-changes", _apply_changes, "catalog")
    add_command("order-history", _order_history, "catalog")
    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="such as '5 minutes'; default: stop after the files at hand"
    )
    stream.add_argument("--files-per-batch", type=int)
    query_names = sorted(named_queries())
    add_command("query", _query).add_argument(
        "name", choices=query_names, metavar="name", help=", ".join(query_names)
    )

    def add_maintenance_command(
        name: str, handler: Callable[..., None]
    ) -> ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(command=handler)
        command.add_argument("--target", required=True, help="the folder of the table")
        return command

    add_maintenance_command("name", _name).add_argument(
        "--name", dest="table_name", required=True
    )
    add_maintenance_command("expired", _expired).add_argument(
        "--grace-hours", type=float, default=GRACE_PERIOD / timedelta(hours=1)
    )
    return parser
