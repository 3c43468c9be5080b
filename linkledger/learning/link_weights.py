"""Data-driven attribution: how much each link raises the odds that a journey ends in a purchase."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkledger.journeys.paths import JOURNEY_KEY
from linkledger.learning.convergence import ConvergenceError
from linkledger.operators.joins import skew_join
from linkledger.operators.scratch import materialize

_INTERCEPT_INDEX = -1


def learned_link_weights(
    journey_touches: DataFrame, model_path: str, max_iterations: int = 10_000
) -> DataFrame:
    """Fit a ridge logistic regression and return each label's weight, with the intercept under a null label.

    The objective is the summed loss plus half the sum of squared weights, so rare links stay near 0.
    Labels are indexed in Spark, and the model is fitted on the indices only. The model is saved to
    ``regression`` under ``model_path``, and the label-to-index mapping to ``labels``.

    Raises:
        ConvergenceError: if the fit reaches ``max_iterations``.
    """
    spark = journey_touches.sparkSession
    journey_labels = materialize(
        journey_touches.select(*JOURNEY_KEY, "event_label").distinct()
    )
    labels = materialize(_index_labels(journey_labels.select("event_label").distinct()))
    examples = materialize(
        skew_join(journey_labels, labels, ["event_label"])
        .groupBy(*JOURNEY_KEY)
        .agg(F.expr("sort_array(collect_list(feature)) AS links"))
        .groupBy("links", F.expr("double(purchase_time IS NOT NULL) AS label"))
        .agg(F.expr("count(*) AS journeys"))
    )
    totals = [
        F.expr("sum(journeys) AS journeys"),
        F.expr("sum(IF(label = 1, journeys, 0)) AS conversions"),
    ]
    counts = examples.selectExpr(
        "*", f"explode(array_append(links, {_INTERCEPT_INDEX})) AS feature"
    )
    counts = counts.groupBy("feature").agg(*totals).join(labels, "feature", "left")
    n_journeys, n_conversions, n_features = examples.agg(
        *totals, F.expr("max(array_max(links)) + 1")
    ).first()
    weights = np.empty(0)
    if n_conversions not in (0, n_journeys):
        # The tolerance applies to the mean loss, where a rare label's contribution shrinks as journeys increase.
        options = {
            "regParam": 1 / n_journeys,
            "tol": 2e-4 / n_journeys**0.5,
            "maxIter": max_iterations,
        }
        regression = LogisticRegression(
            weightCol="journeys", standardization=False, **options
        )
        model = regression.fit(
            examples.withColumn("features", _to_indicator_vector("links", n_features))
        )
        if model.summary.totalIterations >= max_iterations:
            raise ConvergenceError("the link weights", max_iterations)
        model.save(f"{model_path}/regression")
        labels.write.parquet(f"{model_path}/labels")
        weights = np.append(model.intercept, model.coefficients.toArray())
    fitted = spark.createDataFrame(
        pa.table(
            {"feature": np.arange(len(weights)) + _INTERCEPT_INDEX, "weight": weights}
        )
    )
    return counts.join(fitted, "feature").select(
        "event_label", "journeys", "conversions", "weight"
    )


def _index_labels(labels: DataFrame) -> DataFrame:
    """Assign each label a unique ``feature`` index. Indices are interleaved across hash shards, leaving few gaps."""
    n_shards = int(labels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = F.pmod(F.hash("event_label"), F.lit(n_shards))
    index_in_shard = (
        F.row_number().over(Window.partitionBy(shard).orderBy("event_label")) - 1
    )
    return labels.withColumn("feature", index_in_shard * n_shards + shard)


def _to_indicator_vector(indices: str, size: int) -> Column:
    """Build a sparse vector of ones by parsing its serialized form as JSON, since Spark has no built-in for it."""
    vector = f"named_struct('type', 0, 'size', {size}, 'indices', {indices}, 'values', transform({indices}, x -> 1D))"
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(
        F.expr(f"to_json(named_struct('vector', {vector}))"), schema
    ).vector
