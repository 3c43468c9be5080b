"""Named queries that run the audits against a data directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from linkledger.audits import blind_spots, orders, recovery, traffic
from linkledger.operators.scratch import run_concurrently
from linkledger.plans.attribution import single_credit_lines
from linkledger.plans.report import attribution_report
from linkledger.plans.run import Run, build_runs
from linkledger.settings import PINNED_SETTINGS, Settings
from linkledger.sources.readers import Sources


def order_attribution_status(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Report why each order in the run was or was not credited."""
    return orders.order_statuses(Run.open(spark, data_dir, settings))


def orphan_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return tracked purchases with no matching order."""
    run = Run.open(spark, data_dir, settings)
    return orders.orphan_tracks(run.tracks, run.bookings)


def recover_untracked_orders(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return untracked orders whose visitor and time can be unambiguously recovered from unmatched tracking rows."""
    return recovery.recover_untracked_orders(Run.open(spark, data_dir, settings))


def tracking_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute the share of each site's daily orders captured by web tracking."""
    run = Run.open(spark, data_dir, settings)
    return orders.tracking_coverage(run.values, run.bookings, run.tracks)


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Reconcile tracked revenue against booked revenue per site and day."""
    return orders.revenue_reconciliation(Run.open(spark, data_dir, settings).tracked)


def double_credit_audit(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return orders that the report credits more than once."""
    run = Run.open(spark, data_dir, settings)
    return orders.double_credits(run.winners, run.values, settings.horizon)


def deduplicated_report(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build the daily report with each order credited to one touch at its true value, so totals match sales."""
    run = Run.open(spark, data_dir, settings)
    credits = single_credit_lines(run.winners, run.values, settings.horizon)
    return attribution_report(run.sides.touches, credits, settings.windows)


def lookback_losses(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Report credit lost in the run's first days because the winning touches predate its date range."""
    return blind_spots.lookback_losses(Run.open(spark, data_dir, settings))


def unplaced_clicks(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Report apps and devices with no platform mapping, and the orders they leave uncredited."""
    return blind_spots.unmapped_platform_clicks(Run.open(spark, data_dir, settings))


def clock_shift_credits(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return orders whose touch-to-purchase lag is wrong because it spans a DST transition."""
    return blind_spots.dst_affected_credits(Run.open(spark, data_dir, settings))


def report_restatement(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return report rows that have changed since last week's run."""
    run_dates = [settings.run_date - timedelta(weeks=1), settings.run_date]
    last_week, this_week = build_runs(
        Sources.in_folder(spark, data_dir), settings, run_dates
    )
    run_concurrently(spark, lambda: last_week.winners, lambda: this_week.winners)
    return orders.restatement(last_week, this_week)


def bot_visitors(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return visitors whose session count exceeds the bot threshold."""
    sources = Sources.in_folder(spark, data_dir)
    return traffic.bot_profiles(sources.sessions, sources.tracks, settings)


def report_without_bots(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build the daily report with bot visitors filtered out before attribution."""
    return traffic.RunWithoutBots.open(spark, data_dir, settings).report


def dead_links(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return links that are clicked but can never be credited."""
    run = Run.open(spark, data_dir, settings)
    return traffic.dead_links(run.touches, run.sources.orders)


def link_traffic_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Flag days on which a link's traffic spiked or dropped."""
    return traffic.link_traffic_anomalies(
        Run.open(spark, data_dir, settings).touches, settings
    )
