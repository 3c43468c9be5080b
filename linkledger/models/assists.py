"""Closed (last-touch) and assisted orders per link."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions.clock import to_micros, hours_between
from linkledger.functions.money import subtract_money, total
from linkledger.operators.joins import skew_join
from linkledger.operators.scratch import materialize_all
from linkledger.operators.timeline import cumulative_totals
from linkledger.plans.matching import Matches
from linkledger.plans.touches import LINK_KEY
from linkledger.settings import Settings


def assisted_orders(
    matches: Matches, order_values: DataFrame, settings: Settings
) -> DataFrame:
    """Return the count and value of the orders each link closed (last touch) or only assisted (earlier touch).

    An order counts once per link, regardless of the number of touches. For skewed visitors, touches are therefore
    merged into non-overlapping periods, whose orders are counted as the difference of two running totals.
    """
    order_values = order_values.select("order_id", "value_usd")
    last_touches = matches.latest().filter(f"hours <= {settings.horizon}")
    eligible_touches = matches.order_touches().filter(
        hours_between("touch_time", "track_time") <= settings.horizon
    )
    touched_orders = eligible_touches.select(*LINK_KEY, "order_id")
    if matches.crowded:
        # Tied tracking rows can map an order to several visitors, so running totals would double-count it.
        shared_flags = matches.tracked.groupBy("order_id").agg(
            F.expr("min(visitor_id) < max(visitor_id) AS shared")
        )
        skewed_orders, periods = materialize_all(
            matches.crowded_orders()
            .join(shared_flags, "order_id")
            .join(order_values, "order_id"),
            _covered_periods(matches, settings.horizon_micros),
        )
        in_period = to_micros("track_time").between(F.col("start"), F.col("end"))
        shared_orders = (
            skewed_orders.filter("shared").join(periods, matches.keys).filter(in_period)
        )
        touched_orders = touched_orders.union(
            shared_orders.select(*LINK_KEY, "order_id")
        )
    link_orders = touched_orders.selectExpr("*", "false AS closes").union(
        last_touches.selectExpr(*LINK_KEY, "order_id", "true")
    )
    order_counts = skew_join(
        link_orders.distinct(), order_values, ["order_id"]
    ).selectExpr(*LINK_KEY, "closes", "1L AS orders", "value_usd")
    if matches.crowded:
        order_counts = order_counts.unionByName(
            _count_in_periods(skewed_orders.filter("NOT shared"), periods, matches.keys)
        )
    return (
        order_counts.groupBy(*LINK_KEY)
        .agg(
            F.expr("sum(IF(closes, orders, 0)) AS closed_orders"),
            F.expr("sum(IF(closes, -orders, orders)) AS assisted_orders"),
            total("value_usd", "closes").alias("closed_usd"),
            total("value_usd", "NOT closes").alias("reached_usd"),
        )
        .filter("closed_orders + assisted_orders > 0")
        .withColumn("assisted_usd", subtract_money("reached_usd", "closed_usd"))
        .drop("reached_usd")
    )


def _covered_periods(matches: Matches, lookback_micros: int) -> DataFrame:
    """Return the periods (``start`` to ``end``) less than ``lookback_micros`` after a touch, per visitor and link.

    Touches are grouped into time buckets as long as the lookback window. Each bucket's touches cover one
    contiguous period, so there are only a few periods per visitor.
    """
    visitor_link_key = [*matches.keys, "event_label"]
    buckets = (
        matches.crowded_touches()
        .dropna(subset=[*matches.keys, "touch_time"])
        .withColumn("position", to_micros("touch_time"))
        .groupBy(
            *visitor_link_key, F.expr(f"position - pmod(position, {lookback_micros})")
        )
        .agg(
            F.expr("min(position) AS start"),
            F.expr(f"max(position) + {lookback_micros} AS expiry"),
        )
    )
    next_start = F.lead("start").over(
        Window.partitionBy(*visitor_link_key).orderBy("start")
    )
    return buckets.select(
        *visitor_link_key, "start", (F.least("expiry", next_start) - 1).alias("end")
    )


def _count_in_periods(
    orders: DataFrame, periods: DataFrame, keys: list[str]
) -> DataFrame:
    boundaries = periods.selectExpr(
        *keys,
        "event_label",
        "stack(2, true, end, false, start - 1) AS (adds, position)",
    )
    orders = orders.withColumns(
        {"position": to_micros("track_time"), "orders": F.expr("1L")}
    )
    signed_exprs = [
        f"IF(adds, {name}, -{name}) AS {name}" for name in ("orders", "value_usd")
    ]
    running_totals = cumulative_totals(
        boundaries, orders, keys, {"orders": "sum", "value_usd": "sum"}
    )
    return running_totals.filter("orders IS NOT NULL").selectExpr(
        *LINK_KEY, "false AS closes", *signed_exprs
    )
