"""Daily job stages exposed as named queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkledger.plans import attribution, orders, touches
from linkledger.plans.run import Run
from linkledger.settings import PINNED_SETTINGS, Settings
from linkledger.sources.readers import read_table


def clean_orders(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the run's active order lines, flattened and with values in US dollars."""
    return Run.open(spark, data_dir, settings).lines


def order_values(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the value of each order after deduplicating its lines."""
    return Run.open(spark, data_dir, settings).values


def pack_purchases(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Map the packs (carts) of the run's orders to the purchases that paid for them."""
    run = Run.open(spark, data_dir, settings)
    return orders.pack_purchases(run.lines, run.packs)


def order_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return order lines with the transaction and item IDs used by web tracking."""
    run = Run.open(spark, data_dir, settings)
    return orders.repeated_transactions(run.lines, run.packs)


def clean_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the run's deduplicated purchase confirmations."""
    return Run.open(spark, data_dir, settings).tracks


def tracked_orders(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return order lines with the visitor and timestamp of each order's latest confirmation."""
    run = Run.open(spark, data_dir, settings)
    return orders.tracked_orders(run.lines, run.packs, run.tracks)


def flatten_hits(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Flatten all sessions into one row per hit."""
    return touches.flatten_hits(read_table(spark, data_dir, "web_sessions"), settings)


def label_targets(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the target and click count of each landing label."""
    return touches.label_targets(read_table(spark, data_dir, "web_sessions"), settings)


def landing_touches(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the run's deduplicated landing link clicks."""
    return Run.open(spark, data_dir, settings).touches


def order_touch_matches(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Count the candidate touches for each tracked order."""
    run = Run.open(spark, data_dir, settings)
    return attribution.order_touch_matches(run.sides.tracked, run.matches, settings)


def last_touch(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the last touch for each order, including ties."""
    return Run.open(spark, data_dir, settings).winners


def credited_touches(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the report's detail rows: all touches, with any orders attributed to them."""
    run = Run.open(spark, data_dir, settings)
    return attribution.credited_touches(run.sides.touches, run.winners)


def single_credit_orders(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return credited orders with ties broken, so each is counted once at its actual value."""
    return Run.open(spark, data_dir, settings).single_credits
