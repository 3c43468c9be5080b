"""Ingest the four sources into date-partitioned landing tables, so a run reads only the partitions it needs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.operators.scratch import run_concurrently
from linkledger.settings import Settings
from linkledger.sources.day_table import DatePartitionedTable
from linkledger.sources.readers import Sources
from linkledger.sources.schemas import SCHEMAS

DAY_COLUMNS = {
    "web_sessions": "session_date",
    "shop_orders": "ord_created_dt",
    "cart_packs": "pck_pack_date",
    "purchase_tracks": "track_date",
}

# Nested arrays whose element counts are reported alongside the row counts.
_ARRAY_COLUMNS = {"web_sessions": "hits.hit_time", "shop_orders": "ord_item.deals"}


def landed_table(spark: SparkSession, root: str, source: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, f"{root}/{source}", DAY_COLUMNS[source])


def land_sources(
    sources: Sources, root: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Write source rows unchanged, optionally filtered to ``days``. Reloading a day overwrites its partition.

    Returns row and array element counts per source and day, computed from the stored tables.
    """

    def land_source(source: str, df: DataFrame) -> DataFrame:
        if source == "cart_packs":
            df = df.selectExpr(
                "*", "CAST(pck_pack_date_created_dttm AS DATE) AS pck_pack_date"
            )
        if days is not None:
            df = df.filter(F.col(DAY_COLUMNS[source]).isin(list(days)))
        table = landed_table(sources.spark, root, source)
        table.overwrite_days(df, days or ())
        size_expr = (
            f"array_size({_ARRAY_COLUMNS[source]})" if source in _ARRAY_COLUMNS else "0"
        )
        return table.read().selectExpr(
            f"'{source}' AS source",
            f"{table.column} AS partition_date",
            f"{size_expr} AS elements",
        )

    # Open all sources first so a schema mismatch fails the job before anything is written.
    source_dfs = run_concurrently(
        sources.spark, *(partial(sources.table, source) for source in DAY_COLUMNS)
    )
    landed_dfs = run_concurrently(
        sources.spark,
        *(partial(land_source, *source) for source in zip(DAY_COLUMNS, source_dfs)),
    )
    return (
        reduce(DataFrame.union, landed_dfs)
        .groupBy("source", "partition_date")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("coalesce(sum(elements), 0) AS element_count"),
        )
    )


def landed_sources(
    spark: SparkSession, root: str, settings: Settings | None = None
) -> Sources:
    """Return the landing tables as ``Sources``, limited to the run's days if ``settings`` is given."""
    days = settings.days if settings else None
    return Sources(
        spark,
        lambda source: landed_table(spark, root, source)
        .read(days)
        .select(*SCHEMAS[source].names),
    )
