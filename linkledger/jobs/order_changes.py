"""Merge the order system's change data capture (CDC) log into the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.ranking import keep_first
from linkledger.operators.scratch import materialize, scratch_scope
from linkledger.sources.day_table import DatePartitionedTable
from linkledger.sources.partitioned_table import Patch


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each order's latest change record, which contains the order's full state."""
    return keep_first(
        changes, ["ord_order_id"], [F.desc("changed_at"), F.desc("change_id")]
    )


def apply_order_changes(orders: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Merge changes into a stored copy of ``orders``, created on the first merge, and return non-deleted orders.

    Changed orders are stored with their change metadata, and deleted orders as tombstones. Stored and incoming
    changes are deduplicated together, so the log can be applied in arbitrary batches, out of order or repeatedly.
    """
    table = DatePartitionedTable(orders.sparkSession, path, "ord_created_dt")
    if not table.exists:
        table.overwrite(orders.unionByName(changes.limit(0), allowMissingColumns=True))
    with scratch_scope():
        applied_changes = table.matching(changes.select("ord_order_id")).filter(
            "change_id IS NOT NULL"
        )
        latest_changes = materialize(
            get_latest_changes(changes.unionByName(applied_changes))
        )
        table.merge(Patch(latest_changes.select("ord_order_id"), latest_changes))
    return (
        table.read()
        .filter("is_deleted IS NOT TRUE")
        .select(*orders.columns, "change_id")
    )
