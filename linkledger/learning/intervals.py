"""Bootstrap confidence intervals for the mean attributed value per visitor, by link kind."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions.labels import has_target_kind
from linkledger.operators.scratch import materialize

BOOTSTRAP_REPLICATES = 1000

# Target number of distinct amounts per resampling bucket.
AMOUNTS_PER_BUCKET = 2000

_GROUP_KEY = ["site", "kind"]


def visitor_values(
    touches: DataFrame, credits: DataFrame, bots: DataFrame
) -> DataFrame:
    """Sum the attributed ``cents`` per site, link kind and visitor who touched it, excluding bots."""
    key_columns = [*_GROUP_KEY, "visitor_id"]
    return (
        touches.where(has_target_kind())
        .selectExpr(*key_columns, "0L AS cents")
        .union(credits.selectExpr(*key_columns, "CAST(value_usd * 100 AS BIGINT)"))
        .groupBy(*key_columns)
        .agg(F.expr("sum(cents) AS cents"))
        .join(bots, "visitor_id", "left_anti")
    )


def bootstrap_value_intervals(
    values: DataFrame, bucket_amounts: int = AMOUNTS_PER_BUCKET
) -> DataFrame:
    """Compute the mean of ``cents`` in dollars and its 95% percentile bootstrap interval per site and kind.

    Each replicate samples exactly as many visitors as the group contains, without loading the whole group into
    one task. Amounts are hashed into buckets, which derive the same allocation of draws from a shared seed and then
    resample independently. Seeds are derived from the keys and sums use integer cents, so results are deterministic.
    """
    histogram = materialize(values.groupBy(*_GROUP_KEY, "cents").count())
    group_stats = histogram.groupBy(*_GROUP_KEY).agg(
        F.expr("sum(count) AS visitors"),
        F.expr("sum(cents * count) / sum(count) / 100 AS mean_usd"),
        F.expr(f"ceil(count(*) / {bucket_amounts}) AS buckets"),
    )
    ordered_window = Window.partitionBy(*_GROUP_KEY).orderBy("bucket")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_columns = [*_GROUP_KEY, "visitors", "mean_usd"]
    buckets = histogram.join(group_stats, _GROUP_KEY).withColumn(
        "bucket", F.expr("pmod(xxhash64(cents), buckets)")
    )
    bucket_sizes = (
        buckets.groupBy(*_GROUP_KEY, "bucket")
        .agg(F.expr("sum(count) AS size"))
        .withColumns(
            {
                "place": F.row_number().over(ordered_window) - 1,
                "sizes": F.collect_list("size").over(unbounded_window),
            }
        )
    )
    amounts = buckets.groupBy(*group_columns, "bucket").agg(
        F.expr("sort_array(collect_list((cents, count))) AS amounts")
    )
    seed = F.expr(f"shiftrightunsigned(xxhash64({', '.join(_GROUP_KEY)}), 1)")
    partial_sums = _make_resample_udf()(
        seed, "place", "sizes", "amounts.cents", "amounts.count"
    )
    return (
        amounts.join(bucket_sizes, [*_GROUP_KEY, "bucket"])
        .select(*group_columns, F.posexplode(partial_sums).alias("replicate", "cents"))
        .groupBy(*group_columns, "replicate")
        .agg(F.expr("sum(cents) / visitors / 100 AS replicate_usd"))
        .groupBy(*group_columns)
        .agg(
            F.expr(
                "percentile_disc(0.025) WITHIN GROUP (ORDER BY replicate_usd) AS low_usd"
            ),
            F.expr(
                "percentile_disc(0.975) WITHIN GROUP (ORDER BY replicate_usd) AS high_usd"
            ),
        )
    )


def _make_resample_udf():
    """Create a pandas UDF that computes a bucket's partial sum for each bootstrap replicate."""

    def compute_bucket_sums(
        seed: int,
        bucket_index: int,
        sizes: np.ndarray,
        cents: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        draws = np.random.default_rng(seed).multinomial(
            sizes.sum(), sizes / sizes.sum(), BOOTSTRAP_REPLICATES
        )[:, bucket_index]
        return (
            np.random.default_rng([seed, bucket_index + 1]).multinomial(
                draws, counts / counts.sum()
            )
            @ cents
        )

    @F.pandas_udf("array<bigint>")
    def resample(*columns: pd.Series) -> pd.Series:
        return pd.Series([compute_bucket_sums(*bucket) for bucket in zip(*columns)])

    return resample
