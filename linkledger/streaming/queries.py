"""Named queries for the streaming jobs. Each processes the available files and returns its result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkledger.operators.scratch import new_scratch_path
from linkledger.settings import PINNED_SETTINGS, Settings
from linkledger.streaming.wiring import StreamFactory


def stream_landing_touches(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Extract landing touches from the session stream."""
    return _create_stream_factory(spark, data_dir, settings).touches().catch_up()


def stream_tracked_orders(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each order's latest rows from the tracking stream."""
    return _create_stream_factory(spark, data_dir, settings).tracked_orders().catch_up()


def stream_last_touch(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute last-touch attribution for each order from the session and tracking streams."""
    return _create_stream_factory(spark, data_dir, settings).last_touch().catch_up()


def stream_attribution_report(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build the daily attribution report from the session and tracking streams."""
    return _create_stream_factory(spark, data_dir, settings).report().catch_up()


def stream_link_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Count clicks and visitors per link and hour from the hit feed."""
    return _create_stream_factory(spark, data_dir, settings).link_hourly().catch_up()


def stream_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Sessionize the hit feed."""
    return _create_stream_factory(spark, data_dir, settings).sessions().catch_up()


def stream_credit_reversals(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return credited orders that were later cancelled or deleted in the change log."""
    return _create_stream_factory(spark, data_dir, settings).reversals().catch_up()


def stream_untracked_orders(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return order lines that were not confirmed by a tracking row in time."""
    return (
        _create_stream_factory(spark, data_dir, settings).untracked_orders().catch_up()
    )


def _create_stream_factory(
    spark: SparkSession, data_dir: str, settings: Settings
) -> StreamFactory:
    return StreamFactory(spark, data_dir, new_scratch_path(spark, "stream"), settings)
