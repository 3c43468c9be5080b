"""Recover the visitor for orders that attribution drops because of a mismatched quantity or transaction id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.operators.joins import skew_join
from linkledger.operators.scratch import materialize_all
from linkledger.plans.orders import TRACK_KEY
from linkledger.plans.run import Run

_MATCH_KEY = ["site", "item_key", "evidence", "clue"]
_TRACK_COLUMNS = ["site", "item_key", "transaction", "amount", "visitor_id"]


def recover_untracked_orders(run: Run) -> DataFrame:
    """Return untracked orders recovered from unmatched tracking rows, with visitor, time, evidence and value.

    Such a row matches an order line with the same site and item by ``transaction`` id or, if that id is unknown to
    the order system, by day, quantity and ``amount``. An order is recovered if all its matching rows share one
    visitor and none matches another order. Both sides are aggregated per match key to avoid a many-to-many join.
    """
    transactions, tracks = materialize_all(
        run.transactions.select("order_id", "order_date", "unit_price", *TRACK_KEY),
        run.tracks,
    )
    lines, unmatched_tracks = materialize_all(
        _get_untracked_lines(transactions, tracks),
        _get_unmatched_tracks(run, transactions, tracks),
    )
    orders_by_key = lines.groupBy(*_MATCH_KEY).agg(
        *_min_max_aggs("order_id", "order_id", "order")
    )
    candidates = skew_join(
        _explode_match_keys(unmatched_tracks), orders_by_key, _MATCH_KEY
    ).groupBy(*_TRACK_COLUMNS, "track_time")
    candidates = candidates.agg(
        F.expr("min(least_order) != max(greatest_order) AS contested")
    )
    track_aggs = [
        F.expr("max(track_time) AS track_time"),
        F.expr("bool_or(contested) AS contested"),
    ]
    visitors_by_key = (
        _explode_match_keys(candidates)
        .groupBy(*_MATCH_KEY)
        .agg(*_min_max_aggs("visitor_id", "visitor_id", "visitor"), *track_aggs)
    )
    return (
        skew_join(lines, visitors_by_key, _MATCH_KEY)
        .groupBy("order_id")
        .agg(
            *_min_max_aggs("least_visitor", "greatest_visitor", "visitor"),
            *track_aggs,
            F.expr("max(evidence) AS evidence"),
        )
        .filter("least_visitor = greatest_visitor AND NOT contested")
        .join(run.values, "order_id")
        .selectExpr(
            "order_id",
            "least_visitor AS visitor_id",
            "track_time",
            "evidence",
            "value_usd",
        )
    )


def _get_untracked_lines(transactions: DataFrame, tracks: DataFrame) -> DataFrame:
    tracked = skew_join(
        transactions, tracks.select(*TRACK_KEY).distinct(), TRACK_KEY, "left_semi"
    )
    lines = skew_join(
        transactions, tracked.select("order_id").distinct(), ["order_id"], "left_anti"
    )
    amount_key = _build_amount_key(
        "order_date", "try_multiply(quantity, CAST(unit_price * 1000000 AS BIGINT))"
    )
    keyed_lines = lines.withColumns(
        {"transaction": F.col("transaction_id"), "amount": amount_key}
    )
    return _explode_match_keys(keyed_lines).select("order_id", *_MATCH_KEY).distinct()


def _get_unmatched_tracks(
    run: Run, transactions: DataFrame, tracks: DataFrame
) -> DataFrame:
    orphans = skew_join(
        tracks, transactions.select(*TRACK_KEY).distinct(), TRACK_KEY, "left_anti"
    )
    ids = run.sources.orders.select("ord_order_id").union(
        run.sources.packs.select("pck_pack_purchase_id")
    )
    known_ids = ids.distinct().selectExpr(
        "CAST(ord_order_id AS STRING) AS transaction_id", "true AS known"
    )
    amount_key = F.when(
        F.isnull("known"), _build_amount_key("track_date", "revenue_micros")
    )
    return (
        skew_join(
            orphans.dropna(subset=["visitor_id", "track_time"]),
            known_ids,
            ["transaction_id"],
            "left",
        )
        .withColumns({"transaction": F.col("transaction_id"), "amount": amount_key})
        .groupBy(*_TRACK_COLUMNS)
        .agg(F.expr("max(track_time) AS track_time"))
    )


def _build_amount_key(date_col: str, amount_micros: str) -> Column:
    return F.expr(
        f"concat(string({date_col}), ' ', string(quantity), ' ', string({amount_micros}))"
    )


def _explode_match_keys(df: DataFrame) -> DataFrame:
    stack_sql = (
        "stack(2, 'transaction', transaction, 'amount', amount) AS (evidence, clue)"
    )
    return df.selectExpr("*", stack_sql).dropna(subset=_MATCH_KEY)


def _min_max_aggs(min_col: str, max_col: str, suffix: str) -> list[Column]:
    return [
        F.min(min_col).alias(f"least_{suffix}"),
        F.max(max_col).alias(f"greatest_{suffix}"),
    ]
