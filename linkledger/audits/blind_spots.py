"""Audits of credit that the attribution rules miss or misattribute, to decide whether the rules need changing."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.clock import to_utc_instant, to_utc_candidates, hours_between
from linkledger.functions.money import total
from linkledger.functions.platforms import dimension_value
from linkledger.operators.joins import null_safe_join, skew_join
from linkledger.operators.scratch import materialize_all
from linkledger.plans.attribution import filter_creditable_winners, last_touch
from linkledger.plans.matching import Matches
from linkledger.plans.run import Run
from linkledger.plans.scope import day_in_run
from linkledger.plans.touches import (
    TOUCH_KEY,
    hits_to_clicks,
    landing_touches,
    link_hits,
)


def lookback_losses(run: Run) -> DataFrame:
    """Summarize, per site and order date, orders that are uncredited only because their touch predates the run.

    Sessions and orders share one date range, so orders in its first days cannot look back a full horizon.
    """
    settings = run.settings
    # Add one day for the horizon's partial day and one for sessions that started before midnight.
    extra_days = timedelta(hours=settings.horizon).days + 2
    extended_settings = replace(
        settings, lookback_days=settings.lookback_days + extra_days
    )
    tracked, touches = materialize_all(
        run.tracked, landing_touches(run.sources.sessions, extended_settings)
    )

    def get_credited_ids(candidates: DataFrame) -> DataFrame:
        return (
            filter_creditable_winners(
                last_touch(Matches(tracked, candidates)), settings.horizon
            )
            .select("order_id")
            .distinct()
        )

    credited_in_run = get_credited_ids(
        touches.filter(day_in_run("event_date", settings))
    ).withColumn("lost", F.lit(False))
    creditable = (
        get_credited_ids(touches)
        .join(credited_in_run, "order_id", "left")
        .fillna({"lost": True})
    )
    return (
        run.values.join(creditable, "order_id")
        .groupBy("site", "order_date")
        .agg(
            F.expr("count(*) AS creditable_orders"),
            F.expr("count_if(lost) AS lost_orders"),
            total("value_usd", "lost").alias("lost_usd"),
        )
    )


def unmapped_platform_clicks(run: Run) -> DataFrame:
    """Summarize link clicks with no platform mapping, and the orders they leave uncredited, by site, app and device.

    Clicks are counted as distinct touches. An order counts if such a touch wins it within the horizon and no
    tied touch is creditable. It is counted at its true value, once for each winning app name and device.
    """
    settings = run.settings
    group_cols = ["site", "app_name", "device"]
    device = dimension_value("hit.custom_dimensions", settings.device_dimension).alias(
        "device"
    )
    hits = link_hits(
        run.sources.sessions, settings, "hit.app_info.app_name", device
    ).filter("platform IS NULL")
    touches, winners = materialize_all(
        hits_to_clicks(hits, "app_name", "device").distinct(),
        run.winners.filter(F.col("hours") <= settings.horizon),
    )
    uncredited = winners.join(
        filter_creditable_winners(winners), "order_id", "left_anti"
    )
    unmapped_winners = skew_join(
        uncredited, touches, [name for name in TOUCH_KEY if name != "platform"]
    )
    order_values = (
        unmapped_winners.select(*group_cols, "order_id")
        .distinct()
        .join(run.values.select("order_id", "value_usd"), "order_id")
    )
    return (
        touches.unionByName(order_values, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.expr("count(visitor_id) AS clicks"),
            F.expr("count(DISTINCT visitor_id) AS visitors"),
            F.expr("count(order_id) AS orders_taken"),
            total("value_usd").alias("usd_taken"),
        )
    )


def dst_affected_credits(run: Run) -> DataFrame:
    """Return orders whose lag spans a DST transition, with their window by wall-clock and by elapsed time.

    A touch's UTC time comes from its session. Tracking has only local time, so a purchase in a repeated hour is
    ``ambiguous`` if both UTC candidates follow the touch. The candidate that spans a transition is then reported.
    """
    settings = run.settings

    def build_window_sql(hours_col: str) -> str:
        return f"CASE {' '.join(f'WHEN {hours_col} <= {limit} THEN {limit}' for limit in sorted(settings.windows))} END"

    hits = link_hits(
        run.sources.sessions,
        settings,
        to_utc_instant("visit_start_time", "hit.hit_time").alias("touched"),
    )
    touch_instants = (
        hits_to_clicks(hits, "touched")
        .groupBy(*TOUCH_KEY)
        .agg(F.expr("max(touched) AS touched"))
    )
    utc_candidates = F.filter(
        to_utc_candidates("track_time", "site", settings.sites),
        lambda ts: ts >= F.col("touched"),
    )
    return (
        null_safe_join(run.winners, touch_instants, TOUCH_KEY)
        .withColumn("readings", utc_candidates)
        .selectExpr("*", "explode(readings) AS bought")
        .withColumn("real_hours", hours_between("touched", "bought"))
        .filter("real_hours != hours")
        .selectExpr(
            *("order_id", "site", "touch_time", "track_time", "hours", "real_hours"),
            f"{build_window_sql('hours')} AS reported_window",
            f"{build_window_sql('real_hours')} AS real_window",
            "size(readings) > 1 AS ambiguous",
        )
        .distinct()
    )
