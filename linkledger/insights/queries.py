"""Named insight queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkledger.audits.traffic import RunWithoutBots
from linkledger.insights import carts, links, sales
from linkledger.plans.run import Run
from linkledger.plans.touches import flatten_hits, filter_run_sessions
from linkledger.settings import PINNED_SETTINGS, Settings


def report_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the report's subtotals and grand total for the shortest and longest attribution windows."""
    windows = sorted({min(settings.windows), settings.horizon})
    run = Run.open(spark, data_dir, settings)
    return links.report_rollup(run.sides.touches, run.credits, windows)


def top_links(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each site's top ten links by credited value."""
    run = Run.open(spark, data_dir, settings)
    return links.top_links(run.sides.touches, run.credits, settings.horizon)


def rolling_link_reach(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Count each link's daily, trailing-week and cumulative distinct visitors."""
    return links.rolling_link_reach(
        Run.open(spark, data_dir, settings).touches, settings
    )


def landing_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Count each link's sessions at every step of the purchase funnel."""
    run = Run.open(spark, data_dir, settings)
    return links.landing_funnel(
        run.stored_touches, run.sources.sessions, run.tracks, settings
    )


def credit_by_order_day(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Aggregate credited sales by order date instead of touch date."""
    run = Run.open(spark, data_dir, settings)
    return sales.credit_by_order_day(run.values, run.single_credits, settings.windows)


def conversion_lag_curve(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Aggregate credited orders by hours since the touch, to help size attribution windows."""
    return sales.conversion_lag_curve(
        Run.open(spark, data_dir, settings).single_credits, settings.horizon
    )


def category_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the share of sales credited to links at every level of the category tree."""
    run = Run.open(spark, data_dir, settings)
    return sales.category_attribution(run.lines, run.single_credits)


def deal_performance(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return performance metrics for every deal in the calendar."""
    run = Run.open(spark, data_dir, settings)
    calendar = run.sources.table("deal_calendar")
    return sales.deal_performance(
        calendar, run.sides.touches, run.lines, run.single_credits
    )


def touch_to_purchase_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compare credited orders placed in the touch's session with those placed on a return visit."""
    run = Run.open(spark, data_dir, settings)
    return sales.purchase_visits(run.single_credits, run.sides.tracked)


def buyer_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return retention for buyers acquired through a deal, a category link or no link."""
    run = Run.open(spark, data_dir, settings)
    return sales.buyer_cohorts(run.values, run.single_credits)


def basket_halo(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Measure each link's halo effect: uncredited orders in the baskets attributed to it."""
    run = Run.open(spark, data_dir, settings)
    return sales.basket_halo(run.single_credits, run.bookings, run.values)


def abandoned_carts(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return abandoned cart items and their referring links for retargeting, excluding bots."""
    run = RunWithoutBots.open(spark, data_dir, settings)
    cart_adds = carts.get_latest_cart_adds(
        flatten_hits(filter_run_sessions(run.sources.sessions, settings), settings)
    )
    return carts.abandoned_carts(
        run.without_bots(cart_adds), run.tracks, run.touches, settings.horizon
    )


def bought_together_rules(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return association rules, with confidence and lift, for level-3 categories purchased together."""
    return carts.bought_together_rules(Run.open(spark, data_dir, settings).transactions)
