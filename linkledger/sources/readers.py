"""Batch and streaming readers for the source tables.

A data directory contains one ``<table>.parquet`` per source: either a single file or an optionally
partitioned directory of files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from linkledger.sources.folders import Folder
from linkledger.sources.schemas import SCHEMAS, check_schema

REPORT_SOURCES = ("web_sessions", "shop_orders", "cart_packs", "purchase_tracks")


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, *, check: bool = False
) -> DataFrame:
    """Read a table with its declared schema, pruning undeclared nested fields.

    Spark fills columns missing from the files with nulls. Set ``check`` to validate the schema and raise instead.
    """
    path = table_path(data_dir, table)
    if check:
        check_schema(table, spark.read.parquet(path).schema)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, picking up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[table])
    # By default Spark ignores files over a week older than the newest it has seen, such as files copied in late.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream rejects the literal path of a single file, but accepts a glob that matches it. A directory
    # needs its literal path for partition discovery to work.
    is_single_file = Folder(spark, data_dir).is_file(f"{table}.parquet")
    return reader.parquet(
        table_path(data_dir, "{" + table + "}" if is_single_file else table)
    ).select(*SCHEMAS[table].names)


class Sources:
    """The source tables of a run, each loaded lazily on first use."""

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self.table = cache(load_table)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, *, check: bool = False
    ) -> Sources:
        """Create sources backed by the tables in a data directory."""
        return cls(spark, lambda table: read_table(spark, data_dir, table, check=check))

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Create sources backed by catalog tables or views named after the source tables."""

        def load_table(table: str) -> DataFrame:
            df = spark.table(f"{database}.{table}")
            check_schema(table, df.schema)
            return df.select(*SCHEMAS[table].names)

        return cls(spark, load_table)

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy of these sources with the named tables overridden by the given DataFrames."""
        return Sources(
            self.spark,
            lambda table: overrides[table] if table in overrides else self.table(table),
        )

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def packs(self) -> DataFrame:
        return self.table("cart_packs")

    @property
    def tracks(self) -> DataFrame:
        return self.table("purchase_tracks")

    @property
    def sessions(self) -> DataFrame:
        return self.table("web_sessions")
