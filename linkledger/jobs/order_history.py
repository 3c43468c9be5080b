"""Incrementally maintain the order history table (SCD Type 2) from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.clock import to_micros
from linkledger.operators.crowding import split_skewed_keys
from linkledger.operators.joins import salted_join
from linkledger.operators.ranking import keep_first
from linkledger.operators.scratch import materialize, scratch_scope
from linkledger.operators.timeline import aggregate_preceding
from linkledger.sources.bucket_table import BucketedTable
from linkledger.sources.partitioned_table import Patch

_ORDER_KEY = ["ord_order_id"]


def extend_order_history(
    orders: DataFrame, changes: DataFrame, path: str, *, name: str | None = None
) -> DataFrame:
    """Merge a change log batch into the history table at ``path`` and return all order versions.

    The first call initializes the history from ``orders``, whose rows get a null ``valid_from``. A version is valid
    until the order's next change, and deletions are stored as tombstones marked ``is_deleted``. Only the orders in
    a batch are recomputed. The log may be batched arbitrarily, arrive out of order or be replayed.
    """
    table = BucketedTable(orders.sparkSession, path, _ORDER_KEY)
    table.keep_name(name)
    incoming = changes.withColumnRenamed("changed_at", "valid_from")
    with scratch_scope():
        if table.exists:
            keys = materialize(incoming.select(*_ORDER_KEY).distinct())
            existing = materialize(table.matching(keys).drop("valid_to"))
            all_changes = existing.filter("change_id IS NOT NULL").unionByName(incoming)
            versions = _build_versions(
                existing.filter("change_id IS NULL").select(*orders.columns),
                all_changes,
            )
            table.merge(Patch(keys, materialize(versions)))
        else:
            table.overwrite(
                _build_versions(orders, incoming),
                description="The states of every order over time",
            )
    return table.read().filter("is_deleted IS NOT TRUE").drop("is_deleted")


def _build_versions(base_orders: DataFrame, changes: DataFrame) -> DataFrame:
    deduplicated = materialize(
        keep_first(changes, [*_ORDER_KEY, "valid_from"], [F.desc("change_id")])
    )
    first_changes = deduplicated.groupBy(*_ORDER_KEY).agg(
        F.expr("min(valid_from) AS valid_to")
    )
    versions = salted_join(base_orders, first_changes, _ORDER_KEY, "left")
    reversed_changes = deduplicated.withColumns(
        {"position": -to_micros("valid_from"), "valid_to": F.col("valid_from")}
    )
    split = split_skewed_keys(reversed_changes, reversed_changes.limit(0), _ORDER_KEY)
    for sides, is_skewed in ((split.ordinary, False), (split.crowded, True)):
        if sides:
            change_versions = aggregate_preceding(
                sides[0], _ORDER_KEY, {"valid_to": "min"}, crowded=is_skewed
            ).drop("position")
            versions = versions.unionByName(change_versions, allowMissingColumns=True)
    return versions
