"""Recommend category links for each visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.joins import skew_join
from linkledger.operators.ranking import keep_top
from linkledger.operators.scratch import materialize

# Prior strength: global popularity has the same weight as this many of the visitor's own clicks.
PRIOR_CLICKS = 20


def recommend_targets(
    touches: DataFrame, kind: str = "L3", limit: int = 5
) -> DataFrame:
    """Return the ``limit`` targets of the given kind that each visitor is most likely to click next.

    Scores are the visitor's click counts plus a Dirichlet prior based on global popularity. The top targets are
    therefore either ones the visitor clicked or the most popular ones, so only those candidates are scored.
    """
    clicks = materialize(
        touches.filter((F.col("kind") == kind) & F.col("target_id").isNotNull())
        .groupBy("visitor_id", "target_id")
        .agg(F.expr("count(*) AS clicks"))
    )
    # Count distinct visitors rather than clicks so that a crawler cannot skew popularity.
    popularity = clicks.groupBy("target_id").agg(F.expr("count(*) AS fans"))
    top_targets = (
        popularity.orderBy(F.desc("fans"), "target_id")
        .limit(limit)
        .agg(F.collect_list("target_id"))
    )
    popular_candidates = (
        clicks.select("visitor_id")
        .distinct()
        .withColumn("favourites", top_targets.scalar())
    )
    candidates = (
        clicks.union(
            popular_candidates.selectExpr("visitor_id", "explode(favourites)", "0L")
        )
        .groupBy("visitor_id", "target_id")
        .agg(F.expr("sum(clicks) AS clicks"))
    )
    prior = PRIOR_CLICKS * F.col("fans") / clicks.selectExpr("count(*)").scalar()
    scored = skew_join(candidates, popularity, ["target_id"]).withColumn(
        "score", F.col("clicks") + prior
    )
    recommendations = keep_top(
        scored, ["visitor_id"], [F.desc("score"), "target_id"], limit, "link_rank"
    )
    return recommendations.select("visitor_id", "link_rank", "target_id")
