"""Approximate distinct visitor counts: link reach over any period and audience overlap between links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.operators.scratch import materialize
from linkledger.plans.touches import LINK_KEY
from linkledger.settings import Settings
from linkledger.sources.day_table import DatePartitionedTable

# HyperLogLog sketches of at most 16 kB, with a standard error of 0.8%.
HLL_BITS = 14

# Theta sketches of at most 512 kB, with a standard error of 0.6%. Unlike HyperLogLog, they support intersection.
_THETA_BITS = 15

# Approximate maximum targets per block in the self-join, which limits a task to about 32 MB of sketches at a time.
_BLOCK_TARGETS = 64
_MIN_BLOCKS = 4

# Hash the ID first because sketches ignore the empty string, which is a valid visitor ID.
_VISITOR_HASH = "xxhash64(visitor_id)"


def store_daily_reach(touches: DataFrame, path: str, settings: Settings) -> DataFrame:
    """Overwrite the run's date partitions with one visitor sketch per link and day, and return the full table."""
    daily_sketches = touches.groupBy(*LINK_KEY, "event_date").agg(
        F.expr("count(*) AS touches"),
        F.expr(f"hll_sketch_agg({_VISITOR_HASH}, {HLL_BITS}) AS audience"),
    )
    table = DatePartitionedTable(
        touches.sparkSession, path, "event_date", cluster_by=LINK_KEY
    )
    table.overwrite_days(
        daily_sketches,
        settings.days,
        description="HyperLogLog sketches of each link's daily visitors",
    )
    return table.read()


def reach_by_period(
    daily_sketches: DataFrame, period_name: str, period: Column
) -> DataFrame:
    """Merge daily sketches to estimate reach per period, by link and by site. Site totals have a null label."""
    site_keys = ["site", period_name]
    link_keys = ["site", period_name, "event_label"]
    return (
        daily_sketches.withColumn(period_name, period)
        .groupingSets([link_keys, site_keys], *link_keys)
        .agg(
            F.expr("sum(touches) AS touches"),
            F.expr("hll_sketch_estimate(hll_union_agg(audience)) AS visitors"),
        )
    )


def audience_overlap(touches: DataFrame, kind: str = "L2") -> DataFrame:
    """Estimate the visitor union and intersection sizes for each pair of a site's targets of the given kind.

    The self-join runs on sketches only, one pair per output row. Each site's targets are hashed into blocks, and
    each pair of blocks has its own join key, which distributes the site's pairs across multiple tasks.
    """
    audiences = materialize(
        touches.filter((F.col("kind") == kind) & F.col("target_id").isNotNull())
        .groupBy("site", "target_id")
        .agg(F.expr(f"theta_sketch_agg({_VISITOR_HASH}, {_THETA_BITS}) AS audience"))
    )
    block_counts = audiences.groupBy("site").agg(
        F.expr(f"greatest(ceil(count(*) / {_BLOCK_TARGETS}), {_MIN_BLOCKS}) AS blocks")
    )
    with_blocks = audiences.join(F.broadcast(block_counts), "site").withColumn(
        "block", F.expr("pmod(hash(target_id), blocks)")
    )
    left = with_blocks.selectExpr(
        "site",
        "target_id AS id_a",
        "audience AS a",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
    )
    right = with_blocks.selectExpr(
        "site",
        "target_id AS id_b",
        "audience AS b",
        "explode(sequence(0, block)) AS low",
        "block AS high",
    )
    # Force a sort-merge join. Spark's size estimate ignores the explode, so it would otherwise broadcast one side.
    pairs = left.join(right.hint("merge"), ["site", "low", "high"]).filter(
        "low < high OR id_a < id_b"
    )
    return pairs.selectExpr(
        *("site", "least(id_a, id_b) AS target_a", "greatest(id_a, id_b) AS target_b"),
        f"theta_sketch_estimate(theta_union(a, b, {_THETA_BITS})) AS either_visitors",
        "theta_sketch_estimate(theta_intersection(a, b)) AS shared_visitors",
    )
