"""Cart abandonment and market basket analysis."""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.clock import to_micros, hours_between
from linkledger.operators.crowding import split_skewed_keys
from linkledger.operators.scratch import run_concurrently, materialize, materialize_all
from linkledger.operators.timeline import cumulative_totals
from linkledger.plans.touches import VISITOR_KEY

# A frequent itemset must appear in at least MIN_BASKETS baskets and 1 / MIN_SUPPORT_DENOMINATOR of a site's baskets.
MIN_BASKETS = 2
MIN_SUPPORT_DENOMINATOR = 1000

_CART_ITEM_KEY = [*VISITOR_KEY, "item_key"]


def get_latest_cart_adds(hits: DataFrame) -> DataFrame:
    """Return the latest add-to-cart time (``added_at``) for each visitor, site and item."""
    cart_adds = hits.filter(
        "event_category = 'CART' AND event_action = 'ADD'"
    ).withColumnRenamed("event_label", "item_key")
    return (
        cart_adds.dropna(subset=["item_key", "local_time"])
        .groupBy(*_CART_ITEM_KEY)
        .agg(F.expr("max(local_time) AS added_at"))
    )


def abandoned_carts(
    cart_adds: DataFrame, tracks: DataFrame, touches: DataFrame, horizon: int
) -> DataFrame:
    """Return the rows from ``get_latest_cart_adds`` that have no subsequent purchase.

    Each row includes the visitor's last touch in the ``horizon`` hours before the add, if any.
    Ties between touches are broken by the smallest label.
    """
    last_purchases = tracks.groupBy(*_CART_ITEM_KEY).agg(
        F.expr("max(track_time) AS bought_at")
    )
    abandoned = cart_adds.join(last_purchases, _CART_ITEM_KEY, "left").filter(
        "bought_at IS NULL OR bought_at < added_at"
    )
    clicks = touches.withColumn("position", to_micros("touch_time"))
    inputs = materialize_all(
        abandoned.select(
            *_CART_ITEM_KEY, "added_at", to_micros("added_at").alias("position")
        ),
        clicks.selectExpr(
            *VISITOR_KEY,
            "position",
            "struct(-position AS age, event_label, touch_time) AS touch",
        ),
    )
    non_skewed, skewed = split_skewed_keys(*inputs, VISITOR_KEY)
    with_last_touch = cumulative_totals(
        *non_skewed, VISITOR_KEY, {"touch": "min"}, crowded=False
    )
    if skewed:
        with_last_touch = with_last_touch.unionByName(
            cumulative_totals(*skewed, VISITOR_KEY, {"touch": "min"})
        )
    recent_touch = F.when(
        hours_between("touch.touch_time", "added_at") <= horizon, F.col("touch")
    )
    return with_last_touch.withColumn("touch", recent_touch).select(
        *_CART_ITEM_KEY, "added_at", "touch.event_label", "touch.touch_time"
    )


def bought_together_rules(transactions: DataFrame) -> DataFrame:
    """Return association rules between level-3 categories for each site, with confidence and lift.

    Each member of a frequent itemset is the consequent of one rule, with the other members as the antecedent.
    Itemsets are mined with parallel FP-growth, so baskets are never expanded into their subsets.
    """
    baskets = materialize(
        transactions.filter("l3_id IS NOT NULL")
        .groupBy("site", "transaction_id")
        .agg(F.expr("collect_set(l3_id) AS items"))
        .drop("transaction_id")
    )
    tasks = [
        partial(_mine_frequent_itemsets, baskets, *row)
        for row in baskets.groupBy("site").count().collect()
    ]
    empty_df = baskets.selectExpr(
        "site", "items", "0L AS baskets", "0L AS all_baskets"
    ).limit(0)
    itemsets = reduce(
        DataFrame.union, run_concurrently(baskets.sparkSession, *tasks), empty_df
    )
    consequents = itemsets.filter("size(items) > 1").selectExpr(
        "*", "explode(items) AS l3_id"
    )
    item_counts = itemsets.filter("size(items) = 1").selectExpr(
        "site", "items[0] AS l3_id", "baskets AS alone"
    )
    return (
        consequents.withColumn("given", F.expr("array_remove(items, l3_id)"))
        .join(
            itemsets.selectExpr("site", "items AS given", "baskets AS with_given"),
            ["site", "given"],
        )
        .join(item_counts, ["site", "l3_id"])
        .selectExpr(
            *(
                "site",
                "array_join(CAST(given AS ARRAY<STRING>), ',') AS given_ids",
                "l3_id",
                "baskets",
            ),
            "baskets / with_given AS confidence",
            "baskets / with_given / (alone / all_baskets) AS lift",
        )
    )


def _mine_frequent_itemsets(baskets: DataFrame, site: str, count: int) -> DataFrame:
    min_count = max(MIN_BASKETS, math.ceil(count / MIN_SUPPORT_DENOMINATOR))
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Subtract 0.5 so floating-point rounding in minSupport cannot raise the effective minimum count.
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / count, 1.0), numPartitions=num_partitions
    )
    itemsets = fp_growth.fit(baskets.filter(F.col("site") == site)).freqItemsets.filter(
        F.col("freq") >= min_count
    )
    columns = [
        F.lit(site),
        F.sort_array("items"),
        F.col("freq"),
        F.lit(count).cast("long"),
    ]
    return materialize(
        itemsets.select(*columns).toDF("site", "items", "baskets", "all_baskets")
    )
