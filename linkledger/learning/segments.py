"""Segment visitors by the kinds of link they click."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.labels import TARGET_KINDS, has_target_kind
from linkledger.learning.convergence import ConvergenceError
from linkledger.operators.scratch import materialize

SHARE_COLUMNS = [f"{kind.lower()}_share" for kind in TARGET_KINDS]

# Segments 0 to 3 are each initialized to a single link kind, and segment 4 to a uniform mix.
INITIAL_CENTROIDS = (
    [1.0, 0.0, 0.0, 0.0],
    [0.0, 1.0, 0.0, 0.0],
    [0.0, 0.0, 1.0, 0.0],
    [0.0, 0.0, 0.0, 1.0],
    [0.25, 0.25, 0.25, 0.25],
)


def visitor_segments(
    touches: DataFrame, centroids_path: str, max_iterations: int = 10_000
) -> DataFrame:
    """Return each visitor's click share per link kind and k-means segment, and save the centroids.

    Raises:
        ConvergenceError: if the centroids have not converged after ``max_iterations``.
    """
    visitors = materialize(
        touches.filter(has_target_kind())
        .groupBy("visitor_id")
        .agg(
            *(
                F.expr(f"count_if(kind = '{kind}') / count(*) AS {name}")
                for kind, name in zip(TARGET_KINDS, SHARE_COLUMNS)
            )
        )
    )
    centroids = _fit_centroids(
        materialize(visitors.groupBy(*SHARE_COLUMNS).count()), max_iterations
    )
    centroids_df = touches.sparkSession.range(1).select(
        F.posexplode(F.lit(centroids)).alias("segment", "centre")
    )
    centroids_df.selectExpr(
        "segment", *(f"centre[{i}] AS {name}" for i, name in enumerate(SHARE_COLUMNS))
    ).write.parquet(centroids_path)
    return assign_segments(visitors, centroids).drop("distance")


def assign_segments(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the ``segment`` of the nearest centroid and the squared ``distance`` to it."""
    distance_sql = " + ".join(
        f"pow({name} - centre[{i}], 2)" for i, name in enumerate(SHARE_COLUMNS)
    )
    with_distances = points.withColumn("centres", F.lit(centroids)).withColumn(
        "distances", F.expr(f"transform(centres, centre -> {distance_sql})")
    )
    return with_distances.selectExpr(
        *points.columns,
        "CAST(array_position(distances, array_min(distances)) - 1 AS INT) AS segment",
        "array_min(distances) AS distance",
    )


def _fit_centroids(points: DataFrame, max_iterations: int) -> list[list[float]]:
    """Run Lloyd's algorithm on the distinct points, weighting each by its visitor ``count``.

    MLlib's k-means uses random initialization. Fixed initial centroids keep each segment's meaning stable across
    runs, and decimal sums make the result deterministic on any cluster.
    """
    means = ", ".join(
        f"double(sum(CAST({name} * count AS DECIMAL(28, 15)))) / sum(count)"
        for name in SHARE_COLUMNS
    )
    centroids = list(INITIAL_CENTROIDS)
    for _ in range(max_iterations):
        assigned = assign_segments(points, centroids)
        segment_means = dict(
            assigned.groupBy("segment").agg(F.expr(f"array({means})")).collect()
        )
        new_centroids = [
            segment_means.get(segment, centroid)
            for segment, centroid in enumerate(centroids)
        ]
        if new_centroids == centroids:
            empty = [
                segment
                for segment in range(len(centroids))
                if segment not in segment_means
            ]
            outlier = (
                empty
                and assigned.filter("distance > 1e-24")
                .orderBy(F.desc("distance"), *SHARE_COLUMNS)
                .first()
            )
            if not outlier:
                return centroids
            new_centroids[empty[0]] = [outlier[name] for name in SHARE_COLUMNS]
        centroids = new_centroids
    raise ConvergenceError("the segments", max_iterations)
