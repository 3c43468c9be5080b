"""Find heavy hitters (visitor IDs with a large share of all hits) using mergeable Misra-Gries summaries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.scratch import materialize
from linkledger.plans.touches import hit_count


def find_heavy_hitters(sessions: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return all visitors with at least ``1 / one_in`` of total hits, and none below half that threshold.

    Each task retains and shuffles at most ``4 * one_in`` counters, regardless of visitor cardinality. Counts
    are never overestimated, and are underestimated by less than a quarter of the threshold.
    """
    capacity = 4 * one_in

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters, partition_hits = None, 0
        for batch in batches:
            partition_hits += int(batch["hits"].sum())
            counters = (
                pd.concat([counters, batch])
                .groupby("visitor_id", as_index=False, sort=False)
                .sum()
            )
            if len(counters) > capacity:
                counters["hits"] -= np.partition(counters["hits"], -capacity - 1)[
                    -capacity - 1
                ]
                counters = counters[counters["hits"] > 0]
        if partition_hits:
            yield counters
            yield pd.DataFrame({"visitor_id": [None], "hits": [partition_hits]})

    hit_counts = sessions.select(
        F.expr("full_visitor_id AS visitor_id"),
        hit_count().cast("bigint").alias("hits"),
    )
    # The row with a null visitor_id holds the exact total hit count.
    merged = materialize(
        hit_counts.mapInPandas(summarize_partition, "visitor_id STRING, hits BIGINT")
        .groupBy("visitor_id")
        .agg(F.expr("sum(hits) AS estimated_hits"))
    )
    total_hits = (
        merged.where("visitor_id IS NULL").selectExpr("sum(estimated_hits)").scalar()
    )
    is_heavy_hitter = (
        f"visitor_id IS NOT NULL AND estimated_hits * {2 * one_in} >= total_hits"
    )
    return merged.withColumn("total_hits", total_hits).where(is_heavy_hitter)
