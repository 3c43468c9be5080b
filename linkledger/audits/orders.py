"""Audits of orders that are dropped or double-counted in the report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions.money import cents, subtract_money, total
from linkledger.functions.numbers import safe_divide
from linkledger.operators.joins import skew_join
from linkledger.operators.scratch import materialize
from linkledger.plans.attribution import filter_creditable_winners
from linkledger.plans.orders import TRACK_KEY
from linkledger.plans.report import REPORT_KEY
from linkledger.plans.run import Run
from linkledger.plans.scope import day_in_run
from linkledger.plans.touches import TOUCH_KEY

# Order statuses, indexed by the number of stages the order passed.
STATUSES = (
    "filtered",
    "untracked",
    "mismatch",
    "no_touch",
    "too_old",
    "no_platform",
    "credited",
)

_TRANSACTION_KEY = ["site", "transaction_id"]


def order_statuses(run: Run) -> DataFrame:
    """Return the status of each order in the run's date range: credited, or the stage at which it was dropped.

    Unions the orders that reached each stage, then takes the highest stage per order in a single aggregation.
    """
    orders_in_range = run.sources.orders.filter(
        day_in_run("ord_created_dt", run.settings)
    )
    matched_bookings = skew_join(
        run.bookings,
        run.tracks.select(*_TRANSACTION_KEY).distinct(),
        _TRANSACTION_KEY,
        "left_semi",
    )
    final_stage_sql = f"CASE WHEN hours > {run.settings.horizon} THEN 4 WHEN platform IS NULL THEN 5 ELSE 6 END"
    stage_dfs = [
        orders_in_range.selectExpr("ord_order_id AS order_id", "0 AS stage"),
        run.values.selectExpr("order_id", "1 AS stage", "value_usd"),
        matched_bookings.selectExpr("order_id", "2 AS stage"),
        run.sides.tracked.selectExpr("order_id", "3 AS stage"),
        run.winners.selectExpr("order_id", f"{final_stage_sql} AS stage"),
    ]
    status = F.get(F.lit(list(STATUSES)), F.max("stage"))
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            stage_dfs,
        )
        .groupBy("order_id")
        .agg(status.alias("status"), F.expr("max(value_usd) AS value_usd"))
    )


def orphan_tracks(tracks: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return tracking rows that match no order line, with the first mismatched join key as ``reason``."""
    booking_keys = materialize(bookings.select(*TRACK_KEY).distinct())
    orphans = skew_join(tracks, booking_keys, TRACK_KEY, "left_anti")
    for flag, key in (
        ("known_transaction", _TRANSACTION_KEY),
        ("known_item", [*_TRANSACTION_KEY, "item_key"]),
    ):
        orphans = skew_join(
            orphans,
            booking_keys.selectExpr(*key, f"true AS {flag}").distinct(),
            key,
            "left",
        )
    reason = "CASE WHEN known_item THEN 'quantity' WHEN known_transaction THEN 'no_item' ELSE 'no_transaction' END"
    return orphans.selectExpr(*tracks.columns, f"{reason} AS reason")


def tracking_coverage(
    order_values: DataFrame, bookings: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Compute the share of tracked orders per site and day. A dip below the site's overall rate signals an outage."""
    tracked_bookings = skew_join(
        bookings, tracks.select(*TRACK_KEY).distinct(), TRACK_KEY, "left_semi"
    )
    daily_totals = (
        order_values.join(
            tracked_bookings.selectExpr("order_id", "true AS seen").distinct(),
            "order_id",
            "left",
        )
        .groupBy("site", "order_date")
        .agg(
            F.expr("count(*) AS order_count"),
            total("value_usd").alias("value_usd"),
            F.expr("count(seen) AS tracked_count"),
            total("value_usd", "seen").alias("tracked_usd"),
        )
    )
    site_window = Window.partitionBy("site")
    return daily_totals.select(
        "*",
        safe_divide("tracked_count", "order_count").alias("coverage"),
        (
            F.sum("tracked_count").over(site_window)
            / F.sum("order_count").over(site_window)
        ).alias("site_coverage"),
    )


def revenue_reconciliation(tracked: DataFrame) -> DataFrame:
    """Reconcile tracked revenue against booked revenue per site and day, in local currency."""
    lines = (
        tracked.select(
            "order_id",
            "site",
            "order_date",
            "item_key",
            "quantity",
            "unit_price",
            "revenue",
        )
        .distinct()
        .withColumn("amount", cents("quantity * unit_price"))
        .withColumn("gap", subtract_money("revenue", "amount"))
    )
    return lines.groupBy("site", "order_date").agg(
        F.expr("count(*) AS line_count"),
        F.expr("count(gap) AS comparable_lines"),
        F.expr("count_if(abs(gap) > 0.01) AS differing_lines"),
        total("amount", "gap IS NOT NULL").alias("booked"),
        total("revenue", "gap IS NOT NULL").alias("tracked"),
        total("gap").alias("gap"),
    )


def double_credits(
    winners: DataFrame, order_values: DataFrame, horizon: int
) -> DataFrame:
    """Return orders credited more than once because of ties, with the overstated amount."""
    duplicates = (
        filter_creditable_winners(winners, horizon)
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS credit_rows"),
            F.count_distinct(*TOUCH_KEY).alias("touches"),
            F.expr("count(DISTINCT event_label) AS links"),
            total("value_usd").alias("reported_usd"),
        )
        .filter("credit_rows > 1")
    )
    with_true_value = duplicates.join(
        order_values.selectExpr("order_id", "value_usd AS true_usd"), "order_id"
    )
    return with_true_value.withColumn(
        "excess_usd", subtract_money("reported_usd", "true_usd")
    )


def restatement(old: Run, new: Run) -> DataFrame:
    """Return report rows whose totals for the widest window differ between two runs, on the days both cover."""
    in_both_runs = day_in_run("event_date", old.settings) & day_in_run(
        "event_date", new.settings
    )
    # Rows with no credit in either run cannot differ, so only the winners need comparing.
    winners = old.winners.selectExpr("*", "false AS is_new").union(
        new.winners.selectExpr("*", "true")
    )
    per_transaction = (
        filter_creditable_winners(winners, new.settings.horizon)
        .filter(in_both_runs)
        .groupBy(*REPORT_KEY, "is_new", "transaction_id")
        .agg(total("value_usd").alias("value_usd"))
    )
    return (
        per_transaction.groupBy(*REPORT_KEY)
        .agg(
            F.expr("count_if(NOT is_new) AS old_transactions"),
            F.expr("count_if(is_new) AS new_transactions"),
            total("value_usd", "NOT is_new").alias("old_tgmv"),
            total("value_usd", "is_new").alias("new_tgmv"),
        )
        .withColumn("tgmv_change", subtract_money("new_tgmv", "old_tgmv"))
        .filter("old_transactions != new_transactions OR tgmv_change != 0")
    )
