"""Named identity resolution queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkledger.identity import households
from linkledger.plans.run import Run
from linkledger.settings import PINNED_SETTINGS, Settings


def identity_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Map each purchasing visitor id to its person or household cluster."""
    return households.identity_clusters(
        Run.open(spark, data_dir, settings).tracked, settings.shared_id_buyers
    )


def cross_device_last_touch(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute last-touch attribution, allowing the click and the order to come from different devices."""
    tracked, touches = Run.open(spark, data_dir, settings).sides
    clusters = households.identity_clusters(tracked, settings.shared_id_buyers)
    return households.cross_device_last_touch(tracked, touches, clusters)
