"""Incrementally refresh a published report with late-arriving sessions, orders and cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.jobs.late_sessions import (
    SESSION_KEY,
    get_latest_exports,
    parse_and_materialize,
)
from linkledger.jobs.ledger import Ledger
from linkledger.jobs.order_changes import get_latest_changes
from linkledger.operators.scratch import run_concurrently, materialize, scratch_scope
from linkledger.plans.run import Run
from linkledger.plans.touches import landing_touches, session_id
from linkledger.settings import Settings
from linkledger.sources.bucket_table import BucketedTable
from linkledger.sources.partitioned_table import Patch
from linkledger.sources.readers import Sources


def refresh_report(
    sources: Sources,
    changes: DataFrame,
    export_lines: DataFrame,
    root: str,
    settings: Settings,
    *,
    name: str | None = None,
) -> DataFrame:
    """Apply late-arriving data to the report in the ledger at ``root`` and return its rows.

    The first call publishes the report from the unmodified ``sources``. After that the session and order tables
    are not read again, and only date partitions with changed rows are rewritten. The latest applied version of each
    order and session is tracked, so both inputs may be batched arbitrarily, arrive out of order or be replayed.

    Args:
        changes: Order change log rows since the source snapshot.
        export_lines: JSON session export lines since the source snapshot.
        name: Catalog name for the report.
    """
    spark = sources.spark
    ledger = Ledger(spark, root, settings)
    ledger.report.keep_name(name)
    applied_changes = BucketedTable(spark, f"{root}/applied_changes", ["ord_order_id"])
    applied_lines = BucketedTable(spark, f"{root}/applied_lines", SESSION_KEY)

    def initialize_ledger() -> None:
        if not ledger.exists:
            ledger.build(*Run(sources, settings).sides)

    def build_order_patch() -> tuple[DataFrame, Patch]:
        updates = _filter_newer_rows(
            get_latest_changes(changes), applied_changes, ["changed_at", "change_id"]
        )
        tracked_orders = Run(
            sources.replacing(shop_orders=updates.filter("NOT is_deleted")), settings
        ).tracked
        return updates, Patch(
            updates.selectExpr("ord_order_id AS order_id"), materialize(tracked_orders)
        )

    def build_touch_patch() -> tuple[DataFrame, Patch]:
        updates = _filter_newer_rows(
            get_latest_exports(parse_and_materialize(export_lines)),
            applied_lines,
            ["line_id"],
        )
        keys = updates.select("full_visitor_id", session_id(), "session_date")
        touches = materialize(landing_touches(updates, settings))
        return updates, Patch(
            keys.toDF("visitor_id", "session_id", "event_date"), touches
        )

    with scratch_scope():
        _, (new_changes, order_patch), (new_lines, touch_patch) = run_concurrently(
            spark, initialize_ledger, build_order_patch, build_touch_patch
        )
        ledger.correct(order_patch, touch_patch)
        _record_applied_versions(new_changes, applied_changes)
        _record_applied_versions(new_lines, applied_lines)
    return ledger.report.read()


def _filter_newer_rows(
    incoming: DataFrame, state_table: BucketedTable, version_columns: list[str]
) -> DataFrame:
    """Return rows with an unseen key or a ``stamp`` (struct of ``version_columns``) newer than the last applied."""
    incoming = incoming.withColumn("stamp", F.struct(*version_columns))
    key_columns = state_table.cluster_by
    if state_table.exists:
        applied = state_table.matching(incoming.select(*key_columns)).withColumnRenamed(
            "stamp", "known"
        )
        incoming = (
            incoming.join(applied, key_columns, "left")
            .filter("known IS NULL OR stamp > known")
            .select(*incoming.columns)
        )
    return materialize(incoming)


def _record_applied_versions(updates: DataFrame, state_table: BucketedTable) -> None:
    state_table.merge(
        Patch(
            updates.select(*state_table.cluster_by),
            updates.select(*state_table.cluster_by, "stamp"),
        )
    )
