"""Approximate metrics exposed as named queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkledger.functions.clock import week_start
from linkledger.operators.scratch import new_scratch_path
from linkledger.plans.run import Run
from linkledger.settings import PINNED_SETTINGS, Settings
from linkledger.sketches import audience, credit
from linkledger.sketches.heavy_visitors import find_heavy_hitters
from linkledger.sources.readers import read_table


def approx_attribution_report(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build the daily report with approximate distinct counts."""
    run = Run.open(spark, data_dir, settings)
    return credit.approx_attribution_report(
        run.sides.touches, run.credits, settings.windows
    )


def approx_lag_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate the p50, p90 and p99 lag from last touch to purchase."""
    return credit.lag_quantiles(Run.open(spark, data_dir, settings).winners)


def approx_link_reach(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate weekly distinct visitors per link and per site using only the stored daily sketches."""
    touches = Run.open(spark, data_dir, settings).touches
    daily_sketches = audience.store_daily_reach(
        touches, new_scratch_path(spark, "reach"), settings
    )
    return audience.reach_by_period(
        daily_sketches, "week_start", week_start("event_date")
    )


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate the visitor overlap for each pair of level-2 categories on a site."""
    return audience.audience_overlap(Run.open(spark, data_dir, settings).touches)


def approx_heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitor IDs that account for at least 0.1% of all hits."""
    return find_heavy_hitters(read_table(spark, data_dir, "web_sessions"))
