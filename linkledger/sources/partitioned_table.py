"""Partitioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes before it writes, so an interrupted job would lose the table, and a
merge could not read the partitions it replaces. Instead, each write goes to a new directory, named after
its base version, and a small commit file then lists the partition directories that make up the table::

    _data/v0-3f2a.../event_date=2018-11-01/part-....parquet
    _commits/0000000001.json

Readers skip directories that begin with an underscore, so reading the location directly never mixes versions.
A table supports only one writing job at a time.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkledger.operators.joins import (
    split_by_keys,
    null_safe_semi_join,
    null_safe_anti_join,
)
from linkledger.sources import catalog
from linkledger.sources.folders import Folder

logger = logging.getLogger(__name__)

# Compact a partition once appends have spread it over more than this many directories.
MAX_PIECES = 32

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Patch:
    """An upsert: delete the rows that match ``keys`` on all of its columns, then insert ``rows``.

    Keys without replacement rows are deletes. A patch is idempotent if ``keys`` covers all of ``rows``.
    Both DataFrames are read several times. Set ``wide`` if the stored rows are expensive to shuffle: they
    are then scanned twice, so that rows that cannot match bypass the join.
    """

    keys: DataFrame
    rows: DataFrame
    wide: bool = False

    def apply(self, existing_df: DataFrame) -> DataFrame:
        if not self.wide:
            return null_safe_anti_join(existing_df, self.keys).unionByName(self.rows)
        candidates_df, unmatched_df = split_by_keys(existing_df, self.keys)
        return (
            null_safe_anti_join(candidates_df, self.keys)
            .union(unmatched_df)
            .unionByName(self.rows)
        )


@dataclass(frozen=True)
class StagedWrite:
    """Partition directories that are written but uncommitted, and the directories they will replace."""

    schema: StructType
    written: list[str]
    replaced: list[str]


def iter_commits(spark: SparkSession, path: str) -> Iterator[dict[str, Any]]:
    """Yield the committed states of the table at ``path``, newest first."""
    commit_log = Folder(spark, f"{str(path).rstrip('/')}/_commits")
    filename = commit_log.last("*.json")
    while filename and commit_log.has(filename):
        state = json.loads(commit_log.read_text(filename))
        yield state
        filename = _commit_filename(state["version"] - 1)


def write_of(folder: str) -> str:
    """Return the write directory that contains a partition directory."""
    return folder.partition("/")[0]


class PartitionedTable:
    """A snapshot of the table at ``path`` when it was opened, plus the changes made through this instance."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str,
        *,
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.column = partition_column
        self.cluster_by = list(cluster_by)
        self.data = Folder(spark, f"{self.path}/_data")
        self.own_writes: set[str] = set()
        self._uncommitted: set[str] = set()
        self._new_properties: dict[str, object] = {}
        self._lock = threading.Lock()
        self._listed: dict[tuple[str, ...], DataFrame] = {}
        self._state = next(
            iter_commits(spark, path), {"version": 0, "folders": [], "properties": {}}
        )

    @staticmethod
    def open(spark: SparkSession, path: str) -> PartitionedTable:
        """Open an existing table of any type for reading, catalog registration or cleanup."""
        for state in iter_commits(spark, path):
            return PartitionedTable(
                spark, path, state["partitioned_by"], cluster_by=state["clustered_by"]
            )
        raise FileNotFoundError(f"no table has been written to {path}")

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def properties(self) -> Mapping[str, Any]:
        """Table metadata set by writers, such as a description."""
        return self._state["properties"]

    @property
    def folders(self) -> list[str]:
        """The partition directories of the current version, relative to ``data``."""
        return self._state["folders"]

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return StructType.fromJson(self._state["schema"])

    def keep_name(self, name: str | None) -> None:
        """Register the table in the catalog. Every later commit, from any job, refreshes the entry."""
        if name:
            self._new_properties["name"] = catalog.resolve_table_name(
                self.spark, name, self.data
            )
            if self.exists:
                self.commit(StagedWrite(self.schema, [], []))

    def refresh_name(self) -> None:
        """Point the table's catalog entry, if it has one, at the current version."""
        if name := self.properties.get("name"):
            catalog.register_table(self.spark, name, self.data, self._state)

    def partitions_of(self, df: DataFrame) -> list | None:
        """Return the distinct partition values of ``df``, or None if it lacks the columns to derive them."""
        if not set(self._deciding_columns()) <= set(df.columns):
            return None
        return [value for (value,) in df.select(self._partition()).distinct().collect()]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later commits do not affect the result."""
        return self.read_folders(
            self.folders
            if partitions is None
            else self._folders_of(_partition_names(partitions))
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = self.schema
        if not folders:
            return self.spark.range(0).select(
                *(
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in schema
                )
            )
        df = self._listed.get(tuple(folders))
        if df is None:
            reader = self.spark.read.schema(schema).options(
                **catalog.read_options(self.data)
            )
            df = self._listed[tuple(folders)] = reader.parquet(
                *(f"{self.data.path}/{folder}" for folder in folders)
            )
        return df.selectExpr(*schema.names)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match ``keys``, pruning partitions if they can be derived from the keys."""
        return null_safe_semi_join(self.read(self.partitions_of(keys)), keys)

    def missing(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table."""
        return (
            null_safe_anti_join(
                df, self.matching(df.select(*key_columns)).select(*key_columns)
            )
            if self.exists
            else df
        )

    def overwrite(self, df: DataFrame, **properties: Any) -> None:
        """Create the table or replace all of its contents."""
        self.commit(StagedWrite(df.schema, self._write(df), self.folders), **properties)

    def append(self, df: DataFrame) -> None:
        """Append rows, then compact any partition that spans more than ``MAX_PIECES`` directories."""
        self.commit(StagedWrite(self._fitting_schema(df), self._write(df), []))
        if fragmented := [
            partition
            for partition, folder_count in self._pieces().items()
            if folder_count > MAX_PIECES
        ]:
            self.commit(self._stage(self.read(fragmented), fragmented))

    def merge(
        self, patch: Patch, partitions: Sequence | None = None, **properties: Any
    ) -> None:
        """Apply a patch, rewriting partitions that lose rows or need compaction and appending to the others.

        Pass the ``partitions`` to rewrite, if known, to skip comparing the stored rows with the new ones.
        """
        self.commit(self.stage_merge(patch, partitions), **properties)

    def stage_merge(
        self, patch: Patch, partitions: Sequence | None = None
    ) -> StagedWrite:
        """Stage a ``merge`` without committing, so tables can be written concurrently but committed in order."""
        if not self.exists:
            return self._stage(patch.rows, ())
        partition_expr = F.coalesce(
            self._partition().cast("string"), F.lit(_NULL_PARTITION)
        )
        to_rewrite = _partition_names(partitions or ())
        to_append = set()
        if partitions is None:
            diff_df = _symmetric_difference(self.matching(patch.keys), patch.rows)
            folder_counts = self._pieces()
            for partition, min_delta in (
                diff_df.groupBy(partition_expr).agg(F.min("_balance")).collect()
            ):
                (
                    to_rewrite
                    if min_delta < 0 or folder_counts[partition] >= MAX_PIECES
                    else to_append
                ).add(partition)
        if not to_rewrite and not to_append:
            return StagedWrite(self.schema, [], [])
        merged_df = replace(
            patch, rows=patch.rows.filter(partition_expr.isin(*to_rewrite))
        ).apply(self.read(to_rewrite))
        if to_append:
            inserts_df = diff_df.filter(partition_expr.isin(*to_append)).selectExpr(
                "*", "explode(sequence(1, _balance))"
            )
            merged_df = merged_df.unionByName(inserts_df.select(*merged_df.columns))
        return self._stage(merged_df, to_rewrite)

    def commit(
        self, staged: StagedWrite, *, at: datetime | None = None, **properties: Any
    ) -> None:
        """Make a staged write visible to readers. ``at`` is the commit timestamp and defaults to now."""
        with self._lock:
            self._uncommitted -= set(map(write_of, staged.written))
            state = self._state | {
                "schema": staged.schema.jsonValue(),
                "partitioned_by": self.column,
                "clustered_by": self.cluster_by,
                "properties": {**self.properties, **self._new_properties, **properties},
                "folders": sorted(
                    (set(self.folders) - set(staged.replaced)) | set(staged.written)
                ),
            }
            if state != self._state:
                state["version"] += 1
                state["committed_at"] = (
                    (at or datetime.now(UTC)).astimezone(UTC).isoformat()
                )
                state["running_writes"] = sorted(self._uncommitted)
                commit_log = Folder(self.spark, f"{self.path}/_commits")
                commit_log.create_text(
                    _commit_filename(state["version"]), json.dumps(state)
                )
                self._state, self._listed = state, {}
                logger.info(
                    "%s: version %d, %d partitions written",
                    self.path,
                    self.version,
                    len(staged.written),
                )
            self.refresh_name()

    def _deciding_columns(self) -> list[str]:
        return [self.column]

    def _partition(self) -> Column:
        return F.col(self.column)

    def _stage(self, df: DataFrame, replaced_partitions: Iterable) -> StagedWrite:
        return StagedWrite(
            self._fitting_schema(df),
            self._write(df),
            self._folders_of(_partition_names(replaced_partitions)),
        )

    def _overwrite_partitions(
        self,
        df: DataFrame,
        partitions_to_clear: Iterable,
        properties: Mapping[str, Any],
    ) -> None:
        staged = self._stage(df, ())
        replaced = self._folders_of(
            _partition_names(partitions_to_clear)
            | set(map(_parse_partition_value, staged.written))
        )
        self.commit(replace(staged, replaced=replaced), **properties)

    def _pieces(self) -> Counter[str]:
        return Counter(map(_parse_partition_value, self.folders))

    def _folders_of(self, partition_names: set[str]) -> list[str]:
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partition_names
        ]

    def _fitting_schema(self, df: DataFrame) -> StructType:
        schema = self.schema if self.exists else df.schema
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not these columns"
            )
        return schema

    def _write(self, df: DataFrame) -> list[str]:
        with self._lock:
            write_dir = f"v{self.version}-{uuid.uuid4().hex[:16]}"
            self.own_writes.add(write_dir)
            self._uncommitted.add(write_dir)
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        output_df = df.withColumn(self.column, self._partition()).hint(
            "rebalance", self.column
        )
        output_df = output_df.sortWithinPartitions(self.column, *self.cluster_by)
        written = []
        try:
            output_df.write.partitionBy(self.column).parquet(
                f"{self.data.path}/{write_dir}"
            )
            written = self.data.find(f"{write_dir}/{self.column}=*")
        finally:
            if not written:
                self._uncommitted.discard(write_dir)
        return written


def _commit_filename(version: int) -> str:
    return f"{version:010}.json"


def _symmetric_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows whose counts differ, with the new count minus the old count in ``_balance``."""
    signed_df = old_df.selectExpr("*", "-1 AS _sign").unionByName(
        new_df.selectExpr("*", "1 AS _sign")
    )
    return (
        signed_df.groupBy(*old_df.columns)
        .agg(F.expr("sum(_sign) AS _balance"))
        .filter("_balance != 0")
    )


def _partition_names(partitions: Iterable) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in partitions}


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
