"""Predict the probability that a session ends in a tracked purchase from the activity in that session."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.operators.scratch import run_concurrently, materialize

# Each feature is binned at these edges, giving 20,736 bin combinations.
FEATURE_BIN_EDGES = {
    "checkouts": (1, 2),
    "cart_events": (1, 2, 4),
    "product_views": (1, 2, 4),
    "searches": (1, 3),
    "landing_clicks": (1, 2, 4),
    "hit_count": (2, 4, 8, 16, 32),
    "seconds": (60, 600),
    "in_app": (1,),
}

_FEATURES = list(FEATURE_BIN_EDGES)


def purchase_propensity(
    activity: DataFrame, first_scored_day: date, output_dir: str
) -> DataFrame:
    """Train on sessions before ``first_scored_day`` and score the rest.

    A logistic regression is fitted to session counts per bin combination, so the cost of an iteration does not
    depend on the number of sessions. Training on a single sorted partition makes the fit deterministic.
    The model is saved to ``model`` under ``output_dir``, and its metrics on the scored days to ``quality``.
    """
    bins = {
        name: F.expr(" + ".join(f"int({name} >= {edge})" for edge in edges))
        for name, edges in FEATURE_BIN_EDGES.items()
    }
    sessions = materialize(
        activity.withColumns(
            {**bins, "scored": F.col("session_date") >= first_scored_day}
        ).select(
            "full_visitor_id", "visit_start_time", "scored", "purchased", *_FEATURES
        )
    )
    indicators = [
        f"double({name} > {i})"
        for name, edges in FEATURE_BIN_EDGES.items()
        for i in range(len(edges))
    ]
    bin_counts = materialize(
        sessions.groupBy("scored", "purchased", *_FEATURES).count()
    )
    features = array_to_vector(F.expr(f"array({', '.join(indicators)})"))

    # A pseudocount of 0.5 per class, with all-zero features, keeps the model defined when a class is missing.
    prior = activity.sparkSession.sql(
        "SELECT explode(array(true, false)) AS purchased, 0.5D AS count"
    )
    training = (
        bin_counts.filter("NOT scored")
        .unionByName(prior, allowMissingColumns=True)
        .fillna(0, _FEATURES)
    )
    training = training.coalesce(1).sortWithinPartitions(
        "purchased", "count", *_FEATURES
    )
    (n_examples,) = training.selectExpr("sum(count)").first()
    model = LogisticRegression(
        weightCol="count", regParam=1 / n_examples, standardization=False
    ).fit(
        training.select(
            features.alias("features"), F.expr("double(purchased) AS label"), "count"
        )
    )
    predicted = model.transform(
        bin_counts.filter("scored").withColumn("features", features)
    )
    scores = predicted.select(
        "purchased",
        *_FEATURES,
        "count",
        vector_to_array(F.col("probability"))[1].alias("score"),
    )
    run_concurrently(
        activity.sparkSession,
        lambda: model.save(f"{output_dir}/model"),
        lambda: _evaluate_scores(scores).write.parquet(f"{output_dir}/quality"),
    )
    return (
        sessions.filter("scored")
        .join(scores.select(*_FEATURES, "score").distinct(), _FEATURES)
        .select("full_visitor_id", "visit_start_time", "purchased", "score")
    )


def _evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the session count, observed purchase rate, mean score and ROC AUC."""
    per_score = scores.groupBy("score").agg(
        F.expr("sum(IF(purchased, count, 0)) AS buying"),
        F.expr("sum(IF(purchased, 0, count)) AS others"),
    )
    ranked = per_score.withColumn(
        "outscored", F.sum("others").over(Window.orderBy("score")) - F.col("others") / 2
    )
    return ranked.selectExpr(
        "coalesce(sum(buying + others), 0) AS sessions",
        "sum(buying) / sum(buying + others) AS purchased_share",
        "sum(score * (buying + others)) / sum(buying + others) AS mean_score",
        "try_divide(sum(buying * outscored), double(sum(buying)) * sum(others)) AS roc_area",
    )
