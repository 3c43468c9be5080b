"""Select the top-ranked rows per key.

Spark also applies rank filters before the shuffle, so each task emits only its local top rows and a hot key
is never collected in full on a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest rows for each key, including ties. Null timestamps are treated as earliest."""
    window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(time_col))
    return (
        df.withColumn("_rank", F.rank().over(window)).filter("_rank = 1").drop("_rank")
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order."""
    return keep_top(df, keys, order_by, 1, "_place").drop("_place")


def keep_top(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key in sort order, adding a 1-based row number as ``rank_col``."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {limit:d}"
    )
