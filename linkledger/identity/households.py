"""Cluster visitor ids into people or households using shared buyer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.components import connected_components
from linkledger.operators.joins import salted_join, skew_join
from linkledger.operators.scratch import run_concurrently, materialize
from linkledger.plans.matching import TARGET_COLUMNS, Matches
from linkledger.plans.touches import TOUCH_KEY


def identity_clusters(tracked: DataFrame, max_buyers: int) -> DataFrame:
    """Return each visitor with its cluster id (the cluster's smallest buyer id) and cluster size.

    Visitor ids with more than ``max_buyers`` buyers are excluded to avoid linking unrelated people.
    Each remaining visitor is represented in the graph by its smallest buyer id, so only visitors with
    multiple buyers add edges.
    """
    pairs = tracked.select("visitor_id", "buyer_id").dropna().distinct()
    visitors = pairs.groupBy("visitor_id").agg(
        F.expr("min(buyer_id) AS first_buyer"), F.expr("count(*) AS buyers")
    )
    edges = materialize(
        skew_join(pairs, visitors.filter(f"buyers <= {max_buyers:d}"), ["visitor_id"])
    )
    components = connected_components(edges.select("first_buyer", "buyer_id"))
    members = edges.join(
        components.withColumnRenamed("node", "buyer_id"), "buyer_id", "left"
    ).withColumn("component", F.coalesce("component", "buyer_id"))
    clusters = members.groupBy("component").agg(
        F.expr("min(buyer_id) AS cluster_id"),
        F.expr("count_if(buyer_id = first_buyer) AS cluster_visitors"),
        F.expr("count(DISTINCT buyer_id) AS cluster_buyers"),
    )
    unique_visitors = members.filter("buyer_id = first_buyer").select(
        "visitor_id", "component"
    )
    return skew_join(unique_visitors, clusters, ["component"]).drop("component")


def cross_device_last_touch(
    tracked: DataFrame, touches: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return each order's latest matching touches across all devices in the purchasing visitor's cluster.

    ``tracked`` and ``touches`` are scanned multiple times.
    """
    clusters = materialize(clusters.select("visitor_id", "cluster_id"))

    def add_household(df: DataFrame) -> DataFrame:
        household = F.expr(
            "coalesce(concat('cluster ', cluster_id), concat('visitor ', visitor_id))"
        )
        joined = salted_join(df, clusters, ["visitor_id"], "left")
        return materialize(joined.withColumn("household", household).drop("cluster_id"))

    projected = tracked.select(
        "order_id", "track_time", "visitor_id", "site", *TARGET_COLUMNS
    )
    lines, clicks = run_concurrently(
        tracked.sparkSession,
        lambda: add_household(projected),
        lambda: add_household(touches),
    )
    matches = Matches(lines.drop("visitor_id"), clicks, owner=["household", "site"])
    winners = matches.latest().select("order_id", *TOUCH_KEY, "hours").distinct()
    purchase_devices = tracked.selectExpr(
        "order_id", "visitor_id", "true AS bought_on"
    ).distinct()
    return skew_join(
        winners, purchase_devices, ["order_id", "visitor_id"], "left"
    ).selectExpr("order_id", *TOUCH_KEY, "hours", "bought_on IS NULL AS other_device")
