"""Credited sales by order day, lag, category, deal, visit, buyer cohort and basket.

``credits`` is always the output of ``single_credit_orders`` and ``order_totals`` the output of ``order_values``,
so each order is counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions.clock import to_micros, week_start
from linkledger.functions.money import coalesce_zero, total
from linkledger.functions.numbers import safe_divide
from linkledger.operators.joins import skew_join
from linkledger.operators.ranking import keep_first
from linkledger.operators.scratch import materialize
from linkledger.plans.matching import explode_targets
from linkledger.plans.orders import CATEGORY_LEVELS
from linkledger.plans.touches import LINK_KEY


def credit_by_order_day(
    order_totals: DataFrame, credits: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Compute each site's daily sales and the portion credited to links within each attribution window."""
    measures = [
        F.expr("count(*) AS order_count"),
        total("value_usd").alias("value_usd"),
    ]
    for hours in windows:
        measures.append(
            F.expr(f"count_if(hours <= {hours}) AS credited_orders_{hours}")
        )
        measures.append(
            total("value_usd", f"hours <= {hours}").alias(f"credited_usd_{hours}")
        )
    orders = order_totals.join(credits.select("order_id", "hours"), "order_id", "left")
    daily_sales = orders.groupBy("site", "order_date").agg(*measures)
    return daily_sales.withColumn(
        "credited_share", safe_divide(f"credited_usd_{max(windows)}", "value_usd")
    )


def conversion_lag_curve(credits: DataFrame, horizon: int) -> DataFrame:
    """Compute cumulative credited orders for every hour after the touch, per site and link kind."""
    hourly_totals = credits.groupBy("site", "kind", "hours").agg(
        F.struct(F.expr("count(*) AS orders"), total("value_usd").alias("usd")).alias(
            "won"
        )
    )
    curves = hourly_totals.groupBy("site", "kind").agg(
        F.expr("map_from_entries(collect_list((hours, won))) AS won")
    )
    curve_window = Window.partitionBy("site", "kind")
    cumulative_window = curve_window.orderBy("hours")
    return (
        curves.selectExpr("*", f"explode(sequence(0L, {horizon}L)) AS hours")
        .selectExpr(
            "site",
            "kind",
            "hours",
            "coalesce(won[hours].orders, 0) AS order_count",
            "won[hours].usd AS usd",
        )
        .withColumn("cumulative_orders", F.sum("order_count").over(cumulative_window))
        .withColumn(
            "cumulative_usd", F.sum(coalesce_zero("usd")).over(cumulative_window)
        )
        .withColumn(
            "cumulative_share",
            F.col("cumulative_orders") / F.sum("order_count").over(curve_window),
        )
        .drop("usd")
    )


def category_attribution(lines: DataFrame, credits: DataFrame) -> DataFrame:
    """Compute sales and their credited share for each site (depth 0) and each node of its category tree."""
    level_columns = [f"{level}_id" for level in CATEGORY_LEVELS]
    flagged_lines = skew_join(
        lines.distinct(),
        credits.selectExpr("order_id", "true AS credited"),
        ["order_id"],
        "left",
    )
    nodes = flagged_lines.selectExpr(
        "*", f"explode(sequence(0, {len(level_columns)})) AS depth"
    ).withColumns(
        {
            name: F.expr(f"IF(depth >= {depth}, {name}, NULL)")
            for depth, name in enumerate(level_columns, 1)
        }
    )
    node_key = ["depth", "site", *level_columns]
    return (
        nodes.groupBy(*node_key, "order_id", "credited")
        .agg(total("value_usd").alias("value_usd"))
        .groupBy(*node_key)
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("count(credited) AS credited_orders"),
            total("value_usd").alias("value_usd"),
            total("value_usd", "credited").alias("credited_usd"),
        )
        .withColumn("credited_share", safe_divide("credited_usd", "value_usd"))
    )


def deal_performance(
    calendar: DataFrame, touches: DataFrame, lines: DataFrame, credits: DataFrame
) -> DataFrame:
    """Compute each deal's clicks, clicks outside its date range, sold and credited orders, and return on budget."""
    deal_key = ["deal_id", "site"]

    def filter_deals(df: DataFrame) -> DataFrame:
        return df.filter("kind = 'DEAL'").withColumnRenamed("target_id", "deal_id")

    daily_clicks = filter_deals(touches).groupBy(*deal_key, "event_date").count()
    click_counts = (
        calendar.join(daily_clicks, deal_key, "left")
        .groupBy(*deal_key, "budget_usd")
        .agg(
            F.expr("sum(count) AS touches"),
            F.expr(
                "sum(count) FILTER (WHERE event_date < starts_on OR event_date > ends_on) AS stale_touches"
            ),
        )
    )
    order_counts = (
        filter_deals(explode_targets(lines))
        .groupBy(*deal_key)
        .agg(F.expr("count(DISTINCT order_id) AS sold_orders"))
    )
    credited_totals = (
        filter_deals(credits)
        .groupBy(*deal_key)
        .agg(
            F.expr("count(*) AS credited_orders"),
            total("value_usd").alias("credited_usd"),
        )
    )
    count_columns = ["touches", "stale_touches", "sold_orders", "credited_orders"]
    return (
        click_counts.join(order_counts, deal_key, "left")
        .join(credited_totals, deal_key, "left")
        .fillna(0, count_columns)
        .withColumn("credited_usd", coalesce_zero("credited_usd"))
        .select(
            *deal_key,
            *count_columns,
            "credited_usd",
            safe_divide("credited_usd", "budget_usd").alias("return_on_budget"),
        )
    )


def purchase_visits(credits: DataFrame, tracked: DataFrame) -> DataFrame:
    """Aggregate credited orders by checkout type and whether they were placed in the same session as the touch."""
    checkouts = tracked.groupBy("order_id").agg(
        F.expr("min(checkout_type) AS checkout_type")
    )
    visit_type = "IF(track_session_id IS NULL, 'unknown', IF(track_session_id = session_id, 'same', 'return'))"
    return (
        credits.join(checkouts, "order_id")
        .groupBy("site", "platform", F.expr(visit_type).alias("visit"), "checkout_type")
        .agg(
            F.expr("count(*) AS order_count"),
            total("value_usd").alias("value_usd"),
            F.expr("avg(hours) AS mean_hours"),
        )
    )


def buyer_cohorts(order_totals: DataFrame, credits: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping buyers by the site, week and credited link kind of their first order."""
    orders = materialize(order_totals.filter("buyer_id IS NOT NULL"))
    cohort_key = ["site", "cohort_week", "won_by"]
    buyers = (
        keep_first(orders, ["buyer_id"], ["order_date", "order_id"])
        .join(credits.select("order_id", "kind"), "order_id", "left")
        .withColumns(
            {
                "cohort_week": week_start("order_date"),
                "won_by": F.expr("coalesce(kind, 'none')"),
            }
        )
        .selectExpr("buyer_id", *cohort_key, "order_date AS first_date")
    )
    weekly_activity = (
        skew_join(orders.drop("site"), buyers, ["buyer_id"])
        .groupBy(
            *cohort_key,
            F.expr(
                "CAST(datediff(order_date, first_date) DIV 7 AS INT) AS week_number"
            ),
        )
        .agg(
            F.expr("count(DISTINCT buyer_id) AS active_buyers"),
            F.expr("count(*) AS order_count"),
            total("value_usd").alias("value_usd"),
        )
    )
    # Every buyer is active in week 0, so the maximum weekly active count is the cohort size.
    with_cohort_size = weekly_activity.withColumn(
        "cohort_buyers", F.max("active_buyers").over(Window.partitionBy(*cohort_key))
    )
    return with_cohort_size.select(
        *cohort_key,
        *("week_number", "cohort_buyers", "active_buyers", "order_count", "value_usd"),
        safe_divide("active_buyers", "cohort_buyers").alias("retention"),
    )


def basket_halo(
    credits: DataFrame, bookings: DataFrame, order_totals: DataFrame
) -> DataFrame:
    """Aggregate baskets by last-touch link, with their credited (direct) and uncredited (halo) orders."""
    basket_key = ["site", "transaction_id"]
    credits = materialize(credits)
    latest_first = F.struct((-to_micros("touch_time")).alias("age"), "event_label")
    direct_totals = credits.groupBy(*basket_key).agg(
        F.min(latest_first)["event_label"].alias("event_label"),
        F.expr("count(*) AS direct_orders"),
        total("value_usd").alias("direct_usd"),
    )
    uncredited = order_totals.select("order_id", "value_usd").join(
        credits, "order_id", "left_anti"
    )
    halo_totals = (
        skew_join(
            bookings.select("order_id", *basket_key).distinct(),
            uncredited,
            ["order_id"],
        )
        .groupBy(*basket_key)
        .agg(F.expr("count(*) AS halo_orders"), total("value_usd").alias("halo_usd"))
    )
    return (
        direct_totals.join(halo_totals, basket_key, "left")
        .groupBy(*LINK_KEY)
        .agg(
            F.expr("count(*) AS baskets"),
            F.expr("sum(direct_orders) AS direct_orders"),
            total("direct_usd").alias("direct_usd"),
            F.expr("coalesce(sum(halo_orders), 0) AS halo_orders"),
            total("halo_usd").alias("halo_usd"),
        )
    )
