"""Detect and isolate skewed keys that have too many rows for a regular join or window.

Nearly all visitor ids have only a few rows, and regular joins and windows are fastest for them. A crawler or a
default id can account for a third of all rows and needs the ``timeline`` operators, which cost more per row but
scale linearly and spread the work across tasks. Both paths are exact, so the thresholds only affect performance.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.operators.scratch import materialize

logger = logging.getLogger(__name__)

# Config key and default for the skew threshold: the maximum rows per unskewed key, across both sides.
MAX_ROWS_SETTING = "spark.linkledger.maxRowsPerKey"
MAX_ROWS = 10_000

# Ratio of the pair threshold to the row threshold. Comparing two rows is much cheaper than shuffling one.
_PAIRS_PER_ROW = 100

# Maximum number of skewed keys to inline in an IN list. Beyond that, use a join and let the planner pick a strategy.
LISTED_KEYS = 1000


class SkewSplit(NamedTuple):
    ordinary: tuple[DataFrame, DataFrame]
    crowded: tuple[DataFrame, DataFrame] | None


def max_rows_per_key(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_ROWS_SETTING, str(MAX_ROWS)))


def split_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> SkewSplit:
    """Split both sides into unskewed and skewed rows by per-key counts. ``crowded`` is None if no key is skewed."""
    max_rows = max_rows_per_key(left.sparkSession)
    key_hash = f"xxhash64({', '.join(keys)})"
    skewed_keys = (
        left.selectExpr(f"{key_hash} AS _key", "true AS on_left")
        .union(right.selectExpr(key_hash, "false"))
        .groupBy("_key")
        .agg(
            F.expr("count_if(on_left) AS lefts"),
            F.expr("count_if(NOT on_left) AS rights"),
        )
        .filter(
            f"lefts + rights > {max_rows} OR double(lefts) * rights > {_PAIRS_PER_ROW * max_rows}"
        )
        .select("_key")
    )
    collected_keys = skewed_keys.orderBy("_key").take(LISTED_KEYS + 1)
    if not collected_keys:
        return SkewSplit((left, right), None)
    logger.info(
        "at least %d values of %s are crowded", len(collected_keys), ", ".join(keys)
    )
    if len(collected_keys) <= LISTED_KEYS:
        is_skewed = F.expr(
            f"{key_hash} IN ({', '.join(f'{key}L' for (key,) in collected_keys)})"
        )
        return SkewSplit(
            (left.filter(~is_skewed), right.filter(~is_skewed)),
            (left.filter(is_skewed), right.filter(is_skewed)),
        )
    materialized_keys = materialize(skewed_keys)
    join_condition = F.expr(f"{key_hash} = _key")
    return SkewSplit(
        (
            left.join(materialized_keys, join_condition, "left_anti"),
            right.join(materialized_keys, join_condition, "left_anti"),
        ),
        (
            left.join(materialized_keys, join_condition, "left_semi"),
            right.join(materialized_keys, join_condition, "left_semi"),
        ),
    )
