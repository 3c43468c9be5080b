"""Batch jobs exposed as named queries. Each writes to a new directory and returns the rows read back from it."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.functions.money import total
from linkledger.jobs import (
    landing,
    late_sessions,
    order_changes,
    order_history,
    publish,
    refresh,
    validation,
)
from linkledger.operators.scratch import (
    ScratchScope,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from linkledger.plans.run import Run, build_runs
from linkledger.settings import PINNED_SETTINGS, SITE_ZONES, Settings
from linkledger.sources.readers import Sources
from linkledger.sources.retention import expire_versions

HOME_SECTION_SETTINGS = replace(
    PINNED_SETTINGS,
    lookback_days=14,
    sites={
        "MLB": SITE_ZONES["MLB"],
        "MLM": SITE_ZONES["MLM"],
        "MLC": "America/Santiago",
    },
    action_token="HOGAR",
    supermarket_only=False,
    windows=(1, 12, 96),
)


def daily_attribution_report(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Publish the daily last-touch attribution report by landing link, platform, site and date."""
    return publish.publish_report(
        _load_validated_sources(spark, data_dir),
        new_scratch_path(spark, "report"),
        settings,
    )


def configured_report(
    spark: SparkSession, data_dir: str, settings: Settings = HOME_SECTION_SETTINGS
) -> DataFrame:
    """Publish the daily report for the home section, with its own sites, attribution windows and shorter lookback."""
    return daily_attribution_report(spark, data_dir, settings)


def publish_named_report(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Publish last week's run and the current run under one catalog name, and return the rows read after each."""
    sources = _load_validated_sources(spark, data_dir)
    target_path = new_scratch_path(spark, "report")
    table_name = f"attribution_{uuid.uuid4().hex}"

    def publish_and_read(run: Run, name: str | None) -> DataFrame:
        columns = publish.publish_report(
            sources, target_path, run.settings, name=name, report=run.report
        ).columns
        return materialize(
            spark.table(table_name).select(
                F.lit(run.settings.run_date).alias("run_date"), *columns
            )
        )

    run_dates = [settings.run_date - timedelta(weeks=1), settings.run_date]
    publish.open_sources(sources)
    # Release only the intermediates shared by the runs. The two reads are returned, so they must outlive this scope.
    shared_scope = ScratchScope()
    try:
        with shared_scope.collecting():
            previous_run, current_run = build_runs(
                sources, settings, run_dates, jointly=True
            )
        return publish_and_read(previous_run, table_name).union(
            publish_and_read(current_run, None)
        )
    finally:
        shared_scope.release()


def expire_report_versions(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Summarize the reports published 7, 4 and 0 days ago after applying a two-day grace period as of tomorrow."""
    run_dates = [settings.run_date - timedelta(days=days_ago) for days_ago in (7, 4, 0)]
    table = publish.report_table(spark, new_scratch_path(spark, "report"))
    versions = []
    with scratch_scope():
        for run in build_runs(
            _load_validated_sources(spark, data_dir), settings, run_dates, jointly=True
        ):
            table.overwrite(
                run.report,
                at=_start_of_day(run.settings.run_date),
                description=publish.build_report_description(run.settings),
            )
            versions.append((table.folders, table.read().count()))
    grace_period = timedelta(days=2)
    now = _start_of_day(settings.run_date + timedelta(days=1))
    expire_versions(table, grace_period, now)

    def summarize_version(
        run_date: date, replaced_on: date | None, version: tuple[list[str], int]
    ) -> DataFrame:
        folders, row_count = version
        status = (
            "live"
            if not replaced_on
            else (
                "expired" if _start_of_day(replaced_on) < now - grace_period else "kept"
            )
        )
        return table.read_folders(
            [folder for folder in folders if table.data.has(folder)]
        ).agg(
            F.lit(run_date).alias("run_date"),
            F.lit(replaced_on).cast("date").alias("replaced_on"),
            F.lit(status).alias("status"),
            F.lit(row_count).cast("long").alias("published_rows"),
            F.count("*").alias("stored_rows"),
            total(f"tgmv_{settings.horizon}").alias("stored_tgmv"),
        )

    return reduce(
        DataFrame.union,
        map(summarize_version, run_dates, [*run_dates[1:], None], versions),
    )


def report_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Backfill report snapshots for the run date and the two preceding dates."""
    start_date = settings.run_date - timedelta(days=2)
    target_path = new_scratch_path(spark, "snapshots")
    return publish.backfill(
        _load_validated_sources(spark, data_dir),
        target_path,
        start_date,
        settings.run_date,
        settings,
    )


def report_history_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Upsert last week's run and then the current run into the history table, and return its rows."""
    run_dates = [settings.run_date - timedelta(weeks=1), settings.run_date]
    target_path = new_scratch_path(spark, "history")
    with scratch_scope():
        previous_run, current_run = build_runs(
            _load_validated_sources(spark, data_dir), settings, run_dates, jointly=True
        )
        publish.extend_history(previous_run, target_path)
        return publish.extend_history(current_run, target_path)


def report_late_data_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Publish the report, then refresh it from the order change log and the session export."""
    sources = _load_validated_sources(spark, data_dir)
    changes = sources.table("order_changes")
    export_lines = sources.table("session_dump")
    return refresh.refresh_report(
        sources, changes, export_lines, new_scratch_path(spark, "ledger"), settings
    )


def land_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the source tables and return row and nested element counts per source and date."""
    return landing.land_sources(
        _load_validated_sources(spark, data_dir), new_scratch_path(spark, "landed")
    )


def validate_sources(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Count the source rows that fail each data quality rule."""
    return validation.validate_sources(
        _load_validated_sources(spark, data_dir),
        new_scratch_path(spark, "quarantine"),
        settings,
    )


def load_session_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the session export and return the outcome for each line."""
    return late_sessions.load_dump(
        _load_validated_sources(spark, data_dir).table("session_dump"),
        new_scratch_path(spark, "export"),
    )


def merge_late_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exported sessions into the session table and return the result."""
    sources = _load_validated_sources(spark, data_dir)
    export_lines = sources.table("session_dump")
    return late_sessions.merge_late_sessions(
        sources.sessions, export_lines, new_scratch_path(spark, "sessions")
    )


def apply_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the order table and return the result."""
    sources = _load_validated_sources(spark, data_dir)
    changes = sources.table("order_changes")
    return order_changes.apply_order_changes(
        sources.orders, changes, new_scratch_path(spark, "orders")
    ).selectExpr(
        *(
            "ord_order_id",
            "ord_created_dt",
            "sit_site_id",
            "ord_pack_id",
            "ord_tgmv_flg",
            "ord_status",
        ),
        "ord_item.id AS item_id",
        "ord_item.qty AS quantity",
        "ord_item.unit_price",
        "ord_buyer.id AS buyer_id",
        "change_id",
    )


def order_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order with its validity interval."""
    sources = _load_validated_sources(spark, data_dir)
    changes = sources.table("order_changes")
    return order_history.extend_order_history(
        sources.orders, changes, new_scratch_path(spark, "order-history")
    ).selectExpr(
        *(
            "ord_order_id",
            "change_id",
            "valid_from",
            "valid_to",
            "ord_created_dt",
            "ord_status",
            "ord_tgmv_flg",
        ),
        "ord_item.id AS item_id",
        "ord_item.qty AS quantity",
        "ord_item.unit_price",
    )


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def _load_validated_sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources.in_folder(spark, data_dir, check=True)
