"""Estimate how many attributed orders were caused by links, using coarsened exact matching.

Visitors who click landing links already have higher purchase intent, so last-touch attribution credits orders
that would have been placed anyway. Exposed visitors are compared only with unexposed visitors matched on site,
device type, session and hit counts, and activity in the week before the run. Unobserved confounders still bias
the estimate, and any effect that links have by keeping visitors browsing is excluded.
This is not a substitute for a holdout test.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.audits.traffic import find_bot_ids
from linkledger.plans.orders import clean_tracks
from linkledger.plans.run import Run
from linkledger.plans.touches import VISITOR_KEY, hit_count, filter_run_sessions

BASELINE_DAYS = 7

# Count covariates used for matching, each mapped to the base of its logarithmic bins.
_MATCHED_COUNTS = {
    "sessions": 1.6,
    "hits": 1.6,
    "earlier_sessions": 2.5,
    "earlier_purchases": 2.5,
}

_STRATUM_KEY = ["site", "in_app", *_MATCHED_COUNTS]

_Z_95 = 1.96


def visitor_outcomes(run: Run) -> DataFrame:
    """Return covariates, exposure and order counts for each non-bot visitor with a session in the run."""
    settings = run.settings
    tracked_orders, touches = run.sides
    extended_settings = replace(
        settings, lookback_days=settings.lookback_days + BASELINE_DAYS
    )
    baseline = replace(
        settings, run_date=settings.first_day, lookback_days=BASELINE_DAYS
    )
    visits = (
        filter_run_sessions(run.sources.sessions, extended_settings)
        .groupBy(F.expr("full_visitor_id AS visitor_id"), "site", "visit_start_time")
        .agg(
            F.expr(
                f"int(max(session_date) >= DATE '{settings.first_day}') AS sessions"
            ),
            F.max(hit_count()).alias("hits"),
            F.expr(
                "max(int(array_max(hits.app_info.app_name) IS NOT NULL)) AS app_sessions"
            ),
        )
    )
    earlier_purchases = (
        clean_tracks(run.sources.tracks, baseline)
        .select(*VISITOR_KEY, "transaction_id")
        .distinct()
    )
    facts = [
        visits.selectExpr(
            *VISITOR_KEY,
            "sessions",
            "sessions * hits AS hits",
            "app_sessions",
            "1 - sessions AS earlier_sessions",
        ),
        earlier_purchases.selectExpr(*VISITOR_KEY, "1 AS earlier_purchases"),
        touches.selectExpr(*VISITOR_KEY, "1 AS touches"),
        tracked_orders.select(*VISITOR_KEY, "order_id")
        .distinct()
        .selectExpr(*VISITOR_KEY, "1 AS orders"),
        run.single_credits.selectExpr(*VISITOR_KEY, "1 AS credited_orders"),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), facts
    )
    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in combined.columns
        if name not in VISITOR_KEY
    ]
    return (
        combined.groupBy(*VISITOR_KEY)
        .agg(*sums)
        .filter("sessions > 0")
        .join(find_bot_ids(run.sources.sessions, settings), "visitor_id", "left_anti")
        .selectExpr("*", "touches > 0 AS exposed", "app_sessions > 0 AS in_app")
    )


def incremental_lift(visitors: DataFrame) -> DataFrame:
    """Estimate incremental orders per site against matched controls, with a 95% confidence interval.

    The difference between ``exposed_visitors`` and ``matched_visitors`` is the number of exposed visitors with no
    match. All order metrics cover matched visitors only. ``caused_credits`` and ``caused_share`` are the number
    and share of their attributed orders that are incremental. ``unmatched_lift`` is the naive lift without matching.
    """
    bins = {
        name: F.expr(f"floor(log({base}, {name}))")
        for name, base in _MATCHED_COUNTS.items()
    }
    strata = (
        visitors.withColumns(bins)
        .groupBy(*_STRATUM_KEY)
        .agg(
            F.expr("count_if(exposed) AS treated"),
            F.expr("count_if(NOT exposed) AS controls"),
            F.expr("sum(IF(exposed, orders, 0)) AS treated_orders"),
            F.expr("sum(IF(exposed, 0, orders)) AS control_orders"),
            F.expr("sum(credited_orders) AS credited"),
            # Sample variance is undefined for a group with one visitor, so fall back to the stratum's variance.
            F.expr(
                "coalesce(variance(orders) FILTER (WHERE exposed), variance(orders)) AS treated_spread"
            ),
            F.expr(
                "coalesce(variance(orders) FILTER (WHERE NOT exposed), variance(orders)) AS control_spread"
            ),
        )
    )

    def sum_matched(expression: str) -> str:
        return f"sum(IF(treated > 0 AND controls > 0, {expression}, 0))"

    site_totals = strata.groupBy("site").agg(
        F.expr("sum(treated) AS exposed_visitors"),
        F.expr(f"{sum_matched('treated')} AS matched_visitors"),
        F.expr(f"{sum_matched('controls')} AS control_visitors"),
        F.expr(f"{sum_matched('credited')} AS credited_orders"),
        F.expr(f"{sum_matched('treated_orders')} AS observed_orders"),
        F.expr(
            f"{sum_matched('control_orders / controls * treated')} AS expected_orders"
        ),
        F.expr(
            f"sqrt({sum_matched('treated * (treated_spread + control_spread * treated / controls)')}) AS error"
        ),
        F.expr("try_divide(sum(treated_orders), sum(treated)) AS exposed_rate"),
        F.expr("try_divide(sum(control_orders), sum(controls)) AS control_rate"),
    )
    return site_totals.withColumn(
        "incremental_orders", F.expr("observed_orders - expected_orders")
    ).selectExpr(
        "* EXCEPT (error, exposed_rate, control_rate)",
        f"incremental_orders - {_Z_95} * error AS incremental_low",
        f"incremental_orders + {_Z_95} * error AS incremental_high",
        "least(greatest(incremental_orders, 0), credited_orders) AS caused_credits",
        "try_divide(caused_credits, credited_orders) AS caused_share",
        "try_divide(incremental_orders, expected_orders) AS lift",
        "try_divide(exposed_rate, control_rate) - 1 AS unmatched_lift",
    )
