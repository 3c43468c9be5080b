"""Publish the daily report, snapshots of past runs, and a history table that extends beyond the lookback window."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.operators.scratch import run_concurrently, scratch_scope
from linkledger.plans.run import Run, build_runs
from linkledger.settings import Settings, days_between
from linkledger.sources.day_table import DatePartitionedTable
from linkledger.sources.readers import REPORT_SOURCES, Sources


def report_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the report table, partitioned by date and clustered by site and platform to match dashboard filters."""
    return DatePartitionedTable(
        spark, path, "event_date", cluster_by=["site", "platform"]
    )


def build_report_description(settings: Settings) -> str:
    return (
        f"Last-touch attribution of {settings.action_token} landing links on {', '.join(settings.sites)}, "
        f"{settings.first_day} to {settings.last_day}"
    )


def open_sources(sources: Sources) -> None:
    # Open all sources up front so that a schema mismatch fails the job before the other sources are scanned.
    run_concurrently(
        sources.spark, *(partial(sources.table, name) for name in REPORT_SOURCES)
    )


def publish_report(
    sources: Sources,
    target_path: str,
    settings: Settings | None = None,
    *,
    name: str | None = None,
    report: DataFrame | None = None,
) -> DataFrame:
    """Create or replace the daily report table and return its rows. The run date defaults to today.

    Args:
        name: Catalog name that dashboards use to query the table. Later runs update the entry automatically.
        report: Precomputed report for these settings, if it was built together with other runs.
    """
    settings = settings or Settings()
    table = report_table(sources.spark, target_path)
    table.keep_name(name)
    open_sources(sources)
    with scratch_scope():
        table.overwrite(
            Run(sources, settings).report if report is None else report,
            description=build_report_description(settings),
        )
    return table.read()


def extend_history(run: Run, target_path: str, *, name: str | None = None) -> DataFrame:
    """Overwrite the date partitions covered by the run, preserving earlier ones, and return the full history."""
    table = report_table(run.sources.spark, target_path)
    table.keep_name(name)
    report = run.report.withColumn("run_date", F.lit(run.settings.run_date))
    table.overwrite_days(
        report, run.settings.days, description="The latest report of every event date"
    )
    return table.read()


def backfill(
    sources: Sources,
    target_path: str,
    start_date: date,
    end_date: date,
    settings: Settings | None = None,
    *,
    max_concurrent_runs: int = 3,
    name: str | None = None,
) -> DataFrame:
    """Write one report snapshot per run date and return the snapshots in the given range.

    Each snapshot is committed atomically with its completion marker. A restart therefore skips completed dates,
    even those with an empty report, while a partially written snapshot stays invisible and is recomputed.
    """
    if end_date < start_date:
        raise ValueError(
            f"the last run date {end_date} lies before the first, {start_date}"
        )
    table = DatePartitionedTable(
        sources.spark,
        target_path,
        "run_date",
        cluster_by=["event_date", "site", "platform"],
    )
    table.keep_name(name)
    run_dates = days_between(start_date, end_date)
    pending_dates = [
        day for day in run_dates if table.properties.get(str(day)) != "complete"
    ]

    def write_snapshot(run: Run) -> None:
        day = run.settings.run_date
        with scratch_scope():
            snapshot = run.report.select(F.lit(day).alias("run_date"), "*")
            table.overwrite_days(
                snapshot,
                [day],
                description="The report of each run date",
                **{str(day): "complete"},
            )

    with scratch_scope():
        runs = build_runs(sources, settings or Settings(), pending_dates)
        run_concurrently(
            sources.spark,
            *(partial(write_snapshot, run) for run in runs),
            at_once=max_concurrent_runs,
        )
    return table.read(run_dates)
