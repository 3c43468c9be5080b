"""Collapse duplicate rows into one row with a count before joins, and expand them afterwards.

Duplicates compress so well that adaptive query execution (AQE) does not detect them as skew, no matter how many
land in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.crowding import max_rows_per_key

COPIES = "copies"


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(COPIES))


def expand_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Repeat each row ``copies`` times, in chunks repartitioned by ``key`` and chunk offset to avoid skew."""
    spark = df.sparkSession
    chunk_size = max_rows_per_key(spark)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = df.withColumn(
        COPIES, F.expr(f"explode(sequence({COPIES}, 1, -{chunk_size}))")
    )
    repeat_expr = F.expr(
        f"explode(array_repeat(true, int(least({COPIES}, {chunk_size}))))"
    )
    return (
        chunks.repartition(n_partitions, key, COPIES)
        .withColumn(COPIES, repeat_expr)
        .drop(COPIES)
    )
